-- Synthetic 3 Hz clock of every episode step (episode index = shard offset + record position).
WITH info AS (
  SELECT root, unnest(from_json(content, '{"splits":[{"name":"VARCHAR","shardLengths":["VARCHAR"],"numExamples":"VARCHAR"}]}').splits) AS s
  FROM (SELECT DISTINCT root, content FROM tfds_manifests WHERE file_name = 'dataset_info.json')
), shards AS (
  SELECT root, generate_subscripts(s.shardLengths, 1) - 1 AS shard, unnest(s.shardLengths)::BIGINT AS n
  FROM info WHERE s.name = 'train'
), offsets AS (
  SELECT root, shard, coalesce(sum(n) OVER (PARTITION BY root ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_episode
  FROM shards
), eps AS (
  SELECT DISTINCT shard_path, record_ordinal, len(steps.is_first) AS n_steps,
         regexp_replace(shard_path, '/[^/]*$', '') AS root,
         CAST(regexp_extract(shard_path, '-(\d{5})-of-\d{5}$', 1) AS INTEGER) AS shard
  FROM rt1_episodes
)
SELECT sequence_name, step, CAST(round_even(step * (1e9 / 3.0), 0) AS BIGINT) AS timestamp_ns
FROM (
  SELECT 'fractal_rt1_train_ep' || (coalesce(first_episode, 0) + record_ordinal) AS sequence_name,
         unnest(range(0, n_steps)) AS step
  FROM eps LEFT JOIN offsets USING (root, shard)
)
