SELECT DISTINCT snapshot_id, folder, landed_at, destination, flight_date, coalesce(len(flights), 0)::INTEGER AS offers
FROM fare_snapshots
