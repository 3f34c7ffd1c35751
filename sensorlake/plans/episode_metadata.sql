-- Descriptive fields of each episode from its lowest row_index row.
SELECT 'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name,
       source_path, episode_index,
       language_instruction, language_instruction_2, language_instruction_3,
       task_category, building, collector_id, "date",
       coalesce(is_episode_successful, false) AS is_episode_successful
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_path, episode_index ORDER BY row_index) AS rn
  FROM droid_steps
  WHERE episode_index IS NOT NULL
    AND NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
)
WHERE rn = 1
