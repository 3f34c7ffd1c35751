"""Bag jobs: topic names, topic resolution and routing, and the per-topic normalizers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import mml
from sensorlake.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bag_messages")


def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mml.messages(_raw(spark, tables_dir))


def normalize_topic_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw bag topic names with their normalized form."""
    return mml.normalize_topic_names(_raw(spark, tables_dir))


def resolve_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested topics found in each bag."""
    return mml.resolve_topics(_raw(spark, tables_dir))


def route_adapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target type of each bag topic and message type."""
    return mml.route_adapters(_raw(spark, tables_dir))


def mml_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag audio data and audio-info messages."""
    return mml.audio(_msgs(spark, tables_dir))


def mml_joint_torque_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm torque commands."""
    return mml.joint_torque_command(_msgs(spark, tables_dir))


def mml_tekscan_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tactile pressure frames."""
    return mml.tekscan_sensor(_msgs(spark, tables_dir))


def mml_standard_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag joint states, end-effector pose and trial text."""
    return mml.standard_messages(_msgs(spark, tables_dir))


def tactile_grid(spark: SparkSession, tables_dir: str, cols: int = 8) -> DataFrame:
    """Tactile frames reshaped into grid cells."""
    return mml.tactile_grid(_msgs(spark, tables_dir), cols)


def approx_topic_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of inter-message gaps per bag topic."""
    return mml.topic_rate_quantiles(_msgs(spark, tables_dir))
