-- Discovery order of step-table episodes by path (byte order) and episode; the first of each name wins.
WITH eps AS (
  SELECT DISTINCT source_path, episode_index,
         'droid_' || regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\.parquet$', '') || '_ep' || episode_index AS sequence_name
  FROM droid_steps
  WHERE episode_index IS NOT NULL
    AND NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
)
SELECT source_path, episode_index, sequence_name,
       row_number() OVER (ORDER BY source_path, episode_index) AS ordinal,
       CAST(row_number() OVER (PARTITION BY sequence_name ORDER BY source_path, episode_index) AS INTEGER) AS name_rank,
       row_number() OVER (PARTITION BY sequence_name ORDER BY source_path, episode_index) = 1 AS winner
FROM eps
