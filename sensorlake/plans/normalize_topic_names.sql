-- Raw bag topic names trimmed of white space and given one leading slash; empty names are errors.
SELECT raw_topic,
       CASE WHEN t = '' THEN NULL WHEN starts_with(t, '/') THEN t ELSE '/' || t END AS topic,
       CASE WHEN t = '' THEN 'empty topic' END AS error
FROM (SELECT DISTINCT topic AS raw_topic, regexp_replace(topic, '^\s+|\s+$', '', 'g') AS t FROM bag_messages)
