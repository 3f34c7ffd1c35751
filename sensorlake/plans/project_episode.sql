-- Step rows of every episode with their rank in file order and the truncated nanosecond clock.
SELECT 'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name,
       row_number() OVER (PARTITION BY source_path, episode_index ORDER BY row_index) - 1 AS msg_index,
       row_index,
       CAST(trunc(CAST("timestamp" AS DOUBLE) * 1e9) AS BIGINT) AS timestamp_ns,
       CAST(reward AS DOUBLE) AS reward, CAST(discount AS DOUBLE) AS discount,
       CAST(task_index AS BIGINT) AS task_index, CAST(frame_index AS BIGINT) AS frame_index
FROM droid_steps
WHERE episode_index IS NOT NULL
  AND NOT list_contains(string_split(source_path, '/'), 'meta')
  AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
