"""sensorlake: robot recordings as typed, nanosecond-stamped Spark tables.

Four recording formats are handled:

* ``droid``       step tables (Parquet) with per-camera MP4 videos,
* ``reassemble``  HDF5 recordings (robot arrays, event camera, audio, segments, cameras),
* ``fractal_rt1`` episode shards (TFRecord) described by JSON manifests,
* ``mml``         ROS bags.

Each format is read into a staging DataFrame, normalized to one shared message
type per ontology (``RobotJoint``, ``Pose``, ``Velocity`` ...), and written as
one Parquet table per type, partitioned by dataset and run.  Every step is a
DataFrame job over all sequences at once; nothing loops over sequences on the
Spark driver.
"""

__version__ = "0.1.0"
