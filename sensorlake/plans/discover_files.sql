-- One sequence per .h5 or .bag file directly under its root; bags named ._* are dropped.
SELECT root, path,
       CASE WHEN rel LIKE '%.h5' THEN 'reassemble_' ELSE 'mml_' END
         || regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS sequence_name,
       length
FROM (SELECT *, substr(path, length(root) + 2) AS rel FROM recording_files)
WHERE position('/' IN rel) = 0
  AND (rel LIKE '%.h5' OR (rel LIKE '%.bag' AND NOT starts_with(rel, '._')))
