-- Segment keys in numeric order per file, each parent before its children.
SELECT source_file, segment_key, child_key,
       row_number() OVER (PARTITION BY source_file
                          ORDER BY TRY_CAST(segment_key AS BIGINT), child_key IS NOT NULL, TRY_CAST(child_key AS BIGINT)) AS rank
FROM (SELECT DISTINCT source_file, segment_key, child_key FROM h5_segments)
