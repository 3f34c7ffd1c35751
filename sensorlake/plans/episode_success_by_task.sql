-- Success rate and mean length of episodes per task category and building.
WITH rows AS (
  SELECT * FROM droid_steps
  WHERE episode_index IS NOT NULL
    AND NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
), first AS (
  SELECT source_path, episode_index, task_category, building, coalesce(is_episode_successful, false) AS ok
  FROM (SELECT *, row_number() OVER (PARTITION BY source_path, episode_index ORDER BY row_index) AS rn FROM rows)
  WHERE rn = 1
), lens AS (
  SELECT source_path, episode_index, count(*) AS n FROM rows GROUP BY ALL
)
SELECT task_category, building, count(*) AS episodes, count(*) FILTER (WHERE ok) AS successful,
       count(*) FILTER (WHERE ok) / count(*) AS success_rate, avg(n) AS mean_steps
FROM first JOIN lens USING (source_path, episode_index)
GROUP BY task_category, building
