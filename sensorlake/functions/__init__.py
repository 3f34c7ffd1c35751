"""Column helpers shared by the jobs: clocks, geometry, names and array shaping.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""
from sensorlake.functions.geometry import euler_to_quaternion, quaternion, vec3
from sensorlake.functions.names import (
    build_episode_path,
    file_name,
    file_stem,
    normalize_topic,
    parse_episode_path,
)
from sensorlake.functions.time import seconds_to_ns, seconds_to_ns_rounded, step_clock_ns

__all__ = [
    "euler_to_quaternion",
    "quaternion",
    "vec3",
    "build_episode_path",
    "file_name",
    "file_stem",
    "normalize_topic",
    "parse_episode_path",
    "seconds_to_ns",
    "seconds_to_ns_rounded",
    "step_clock_ns",
]
