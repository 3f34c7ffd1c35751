-- Tactile frames with data whose length is a multiple of 8, one row per value with its grid cell.
WITH m AS (
  SELECT DISTINCT ON (bag_path, topic, idx)
         'mml_' || regexp_replace(regexp_extract(bag_path, '([^/]*)$', 1), '\.[^.]*$', '') AS sequence_name,
         idx AS msg_index,
         CAST(json_extract(payload, '$.data') AS DOUBLE[]) AS v,
         regexp_replace(topic, '^\s+|\s+$', '', 'g') AS t
  FROM bag_messages
)
SELECT sequence_name, msg_index, CAST(p // 8 AS INTEGER) AS "row", CAST(p % 8 AS INTEGER) AS col, v[p + 1] AS pressure
FROM (SELECT *, unnest(range(0, len(v))) AS p FROM m
      WHERE (t = '/tekscan/frame' OR t = 'tekscan/frame') AND v IS NOT NULL AND len(v) % 8 = 0)
