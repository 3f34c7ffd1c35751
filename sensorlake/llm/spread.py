"""Joins of rows to their groups, where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of more than this share of all rows are spread over tasks; there are at most 1 / share of them.
SHARE = 0.001


def with_pieces(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of ``pieces`` that each one's ``n`` rows are cut into; most have one."""
    total = groups.agg(F.sum("n")).first()[0] or 0
    return groups.withColumn("pieces", F.ceil(F.col("n") / max(1, SHARE * total)).cast("int"))


def per_piece(groups: DataFrame) -> DataFrame:
    """A row for each ``piece`` of each group."""
    return groups.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group and the ``piece`` they fall into by a hash of ``by``.

    ``groups`` has a row for each ``key``, with its ``pieces``.
    """
    large = F.broadcast(groups.where("pieces > 1").select(key, F.col("pieces").alias("_pieces")))
    piece = F.pmod(F.xxhash64(by), F.coalesce("_pieces", F.lit(1))).cast("int")
    return rows.join(large, key, "left").withColumn("piece", piece).drop("_pieces").join(per_piece(groups), [key, "piece"], how)
