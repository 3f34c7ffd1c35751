-- Per-step flags and counters: booleans with null as false, numbers with null kept.
WITH s AS (
  SELECT 'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name,
         row_number() OVER (PARTITION BY source_path, episode_index ORDER BY row_index) - 1 AS msg_index,
         CAST(trunc(CAST("timestamp" AS DOUBLE) * 1e9) AS BIGINT) AS timestamp_ns,
         is_first, is_last, is_terminal, reward, discount, task_index, frame_index
  FROM droid_steps
  WHERE episode_index IS NOT NULL
    AND NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
)
SELECT sequence_name, '/step/is_first' AS topic, msg_index, timestamp_ns, coalesce(is_first, false) AS bool_value, NULL::DOUBLE AS double_value, NULL::BIGINT AS long_value FROM s
UNION ALL SELECT sequence_name, '/step/is_last', msg_index, timestamp_ns, coalesce(is_last, false), NULL, NULL FROM s
UNION ALL SELECT sequence_name, '/step/is_terminal', msg_index, timestamp_ns, coalesce(is_terminal, false), NULL, NULL FROM s
UNION ALL SELECT sequence_name, '/step/reward', msg_index, timestamp_ns, NULL, CAST(reward AS DOUBLE), NULL FROM s
UNION ALL SELECT sequence_name, '/step/discount', msg_index, timestamp_ns, NULL, CAST(discount AS DOUBLE), NULL FROM s
UNION ALL SELECT sequence_name, '/step/task_index', msg_index, timestamp_ns, NULL, NULL, CAST(task_index AS BIGINT) FROM s
UNION ALL SELECT sequence_name, '/step/frame_index', msg_index, timestamp_ns, NULL, NULL, CAST(frame_index AS BIGINT) FROM s
