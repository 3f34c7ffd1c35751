"""The three clock rules of the recordings.

* Robot arrays, cameras, step tables and segments: seconds times 1e9, truncated.
* Event-camera events: seconds times 1e9, rounded half to even.
* Episode shards have no clock; steps get a synthetic fixed-rate time.

Times are ``bigint`` nanoseconds; Spark's ``timestamp`` holds only microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_to_ns(seconds: Column) -> Column:
    """Seconds (widened to double first) to nanoseconds, truncated toward zero.

    1.001 s gives 1000999999 ns.  NaN or infinite input gives null instead of
    failing the job.
    """
    return (seconds.cast("double") * F.lit(1e9)).try_cast("long")


def seconds_to_ns_rounded(seconds: Column) -> Column:
    """Seconds to nanoseconds rounded half to even (``rint``); 1.001 s gives 1001000000 ns."""
    return F.rint(seconds.cast("double") * F.lit(1e9)).try_cast("long")


def step_clock_ns(step: Column, hz: float = 3.0) -> Column:
    """Synthetic time of a 0-based step at ``hz``: rint(step * (1e9 / hz)).

    At 3 Hz the steps 0..4 are 0, 333333333, 666666667, 1000000000, 1333333333.
    """
    return F.rint(step.cast("double") * F.lit(1e9 / hz)).cast("long")
