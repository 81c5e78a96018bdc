SELECT file_id, 0 AS offer_no, folder, file_name, problem AS reason FROM snapshot_files WHERE problem IS NOT NULL
UNION ALL
SELECT file_id, offer_no, folder, file_name, 'bad_offer' FROM list_elements WHERE NOT is_offer
