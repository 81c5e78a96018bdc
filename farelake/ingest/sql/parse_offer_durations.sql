SELECT snapshot_id, offer_no, minutes[1] AS duration, minutes[2] AS layover_duration,
       CASE WHEN offer.is_direct IS NOT TRUE AND minutes[1] >= minutes[2]
            THEN minutes[1] - minutes[2] END AS second_flight_duration,
       CASE WHEN duration <= 90 THEN 'très_court' WHEN duration <= 180 THEN 'court'
            WHEN duration <= 360 THEN 'moyen' WHEN duration <= 720 THEN 'long'
            WHEN duration > 720 THEN 'très_long' END AS flight_type
FROM timed_offers
