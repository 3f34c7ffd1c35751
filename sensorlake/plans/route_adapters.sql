-- Target type per requested bag topic and message type: topic override first, then type default.
WITH m AS (
  SELECT DISTINCT CASE WHEN starts_with(t, '/') THEN t ELSE '/' || t END AS topic, msgtype
  FROM (SELECT regexp_replace(topic, '^\s+|\s+$', '', 'g') AS t, msgtype FROM bag_messages)
  WHERE t <> ''
)
SELECT topic, msgtype,
       CASE topic WHEN '/audio/audio' THEN 'AudioData' WHEN '/audio/audio_info' THEN 'AudioInfo'
                  WHEN '/iiwa/TorqueController/command' THEN 'JointTorqueCommand' WHEN '/tekscan/frame' THEN 'TekscanSensor'
                  ELSE CASE msgtype WHEN 'sensor_msgs/JointState' THEN 'RobotJoint' WHEN 'geometry_msgs/PoseStamped' THEN 'Pose'
                                    WHEN 'std_msgs/String' THEN 'String' END END AS ontology
FROM m
WHERE topic IN ('/audio/audio', '/audio/audio_info', '/iiwa/TorqueController/command', '/tekscan/frame',
                '/allegro_hand_right/joint_states', '/iiwa/joint_states', '/iiwa/eePose', '/trialInfo')
