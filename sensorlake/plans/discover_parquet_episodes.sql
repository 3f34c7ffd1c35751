-- Distinct (file, episode) of data files with their step-row counts.
SELECT source_path, episode_index,
       'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name,
       count(*) AS rows
FROM droid_steps
WHERE episode_index IS NOT NULL
  AND NOT list_contains(string_split(source_path, '/'), 'meta')
  AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
GROUP BY source_path, episode_index
