-- Step-table data files: .parquet at any depth, no ._ name, no 'meta' path component.
SELECT root, path, rel AS rel_path
FROM (SELECT *, substr(path, length(root) + 2) AS rel FROM recording_files)
WHERE path LIKE '%.parquet'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '._')
  AND NOT list_contains(string_split(rel, '/'), 'meta')
