"""Geometry builders: 3-vectors, quaternions and the Euler-angle conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vec3(x: Column, y: Column, z: Column) -> Column:
    """``struct<x, y, z>`` of doubles."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), z.cast("double").alias("z"))


def quaternion(x: Column, y: Column, z: Column, w: Column) -> Column:
    """``struct<x, y, z, w>`` of doubles."""
    return F.struct(
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
        z.cast("double").alias("z"),
        w.cast("double").alias("w"),
    )


def euler_to_quaternion(rx: Column, ry: Column, rz: Column) -> Column:
    """Extrinsic x-y-z Euler angles in radians to a unit quaternion ``(x, y, z, w)``.

    Closed form of Rz * Ry * Rx; the sign of ``w`` is not forced positive.
    (0, 0, pi/2) gives (0, 0, 0.7071, 0.7071).
    """
    sx, cx = F.sin(rx / 2), F.cos(rx / 2)
    sy, cy = F.sin(ry / 2), F.cos(ry / 2)
    sz, cz = F.sin(rz / 2), F.cos(rz / 2)
    return quaternion(
        sx * cy * cz - cx * sy * sz,
        cx * sy * cz + sx * cy * sz,
        cx * cy * sz - sx * sy * cz,
        cx * cy * cz + sx * sy * sz,
    )
