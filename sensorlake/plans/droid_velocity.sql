-- Commanded cartesian velocity: six values to linear and angular, anything else to zeros.
WITH s AS (
  SELECT 'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name,
         row_number() OVER (PARTITION BY source_path, episode_index ORDER BY row_index) - 1 AS msg_index,
         CAST(trunc(CAST("timestamp" AS DOUBLE) * 1e9) AS BIGINT) AS timestamp_ns,
         action_cartesian_velocity AS v,
         coalesce(len(action_cartesian_velocity) = 6, false) AS ok
  FROM droid_steps
  WHERE episode_index IS NOT NULL
    AND NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
)
SELECT sequence_name, msg_index, timestamp_ns,
       CASE WHEN ok THEN {'x': v[1], 'y': v[2], 'z': v[3]} ELSE {'x': 0.0, 'y': 0.0, 'z': 0.0} END AS linear,
       CASE WHEN ok THEN {'x': v[4], 'y': v[5], 'z': v[6]} ELSE {'x': 0.0, 'y': 0.0, 'z': 0.0} END AS angular,
       NOT ok AS malformed
FROM s
