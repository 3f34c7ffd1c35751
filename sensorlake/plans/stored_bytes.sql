-- Stored sequences and bytes per dataset; unknown bytes when any sequence's are unknown.
SELECT dataset_id, count(*) AS sequences,
       CASE WHEN count(stored_bytes) = count(*) THEN sum(stored_bytes) END::BIGINT AS stored_bytes
FROM stored_sequences GROUP BY dataset_id
