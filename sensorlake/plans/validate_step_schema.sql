-- Defects per data file and checked column: null values and lists of the wrong width.
WITH rows AS (
  SELECT * FROM droid_steps
  WHERE NOT list_contains(string_split(source_path, '/'), 'meta')
    AND NOT starts_with(regexp_extract(source_path, '([^/]*)$', 1), '._')
), checks AS (
  SELECT source_path, 'observation_state_joint_position' AS column_name, len(observation_state_joint_position) AS n, 7 AS width FROM rows
  UNION ALL SELECT source_path, 'action_joint_position', len(action_joint_position), 7 FROM rows
  UNION ALL SELECT source_path, 'action_joint_velocity', len(action_joint_velocity), 7 FROM rows
  UNION ALL SELECT source_path, 'observation_state_cartesian_position', len(observation_state_cartesian_position), 6 FROM rows
  UNION ALL SELECT source_path, 'action_cartesian_position', len(action_cartesian_position), 6 FROM rows
  UNION ALL SELECT source_path, 'action_cartesian_velocity', len(action_cartesian_velocity), 6 FROM rows
  UNION ALL SELECT source_path, 'camera_extrinsics_wrist_left', len(camera_extrinsics_wrist_left), 6 FROM rows
  UNION ALL SELECT source_path, 'camera_extrinsics_exterior_1_left', len(camera_extrinsics_exterior_1_left), 6 FROM rows
  UNION ALL SELECT source_path, 'camera_extrinsics_exterior_2_left', len(camera_extrinsics_exterior_2_left), 6 FROM rows
  UNION ALL SELECT source_path, 'timestamp', CASE WHEN "timestamp" IS NULL THEN NULL ELSE 0 END, NULL FROM rows
  UNION ALL SELECT source_path, 'episode_index', CASE WHEN episode_index IS NULL THEN NULL ELSE 0 END, NULL FROM rows
)
SELECT source_path, column_name, defect, count(*) AS row_count
FROM (
  SELECT source_path, column_name,
         CASE WHEN n IS NULL THEN 'null' WHEN width IS NOT NULL AND n <> width THEN 'bad_length' END AS defect
  FROM checks
)
WHERE defect IS NOT NULL
GROUP BY ALL
