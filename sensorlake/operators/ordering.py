"""Exact positions inside very large groups without putting a group in one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts a whole
group inside one task, which fails when one recording holds a large share of
all rows.  Here positions are a two-level prefix sum: rows are cut into blocks
of consecutive order values, block sizes are counted (a small aggregate), their
running offsets are computed over the block table, and each row's position is
its block offset plus its rank inside the block.  Only one block is ever sorted
by a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import shared_dir

DEFAULT_BLOCK = 1 << 16


def position_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out: str = "msg_index",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order_col`` within ``keys``.

    ``order_col`` must be a non-null integer column.  Rows with equal order
    values get consecutive, distinct positions (used for exact repeated rows).
    """
    keys = list(keys)
    blk = "_pos_block"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    sizes = staged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_pos_n"))
    running = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, blk, F.coalesce(F.sum("_pos_n").over(running), F.lit(0)).alias("_pos_off"))
    in_block = Window.partitionBy(*keys, blk).orderBy(order_col)
    return (
        staged.join(offsets, on=keys + [blk], how="inner")
        .withColumn(out, (F.col("_pos_off") + F.row_number().over(in_block) - 1).cast("long"))
        .drop(blk, "_pos_off")
    )


def running_sum_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over earlier rows (by ``order_col``) of the same group.

    Two levels, like :func:`position_in_group`: per-block totals, a running sum
    over the small block table, then a running sum inside each block, so one
    very large group is never sorted in a single task.  ``order_col`` must be a
    non-null integer column with distinct values within a group.
    """
    keys = list(keys)
    blk = "_sum_block"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    totals = staged.groupBy(*keys, blk).agg(F.sum(value_col).alias("_sum_total"))
    before_block = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, F.coalesce(F.sum("_sum_total").over(before_block), F.lit(0)).alias("_sum_off"))
    before_row = Window.partitionBy(*keys, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(offsets, on=keys + [blk], how="inner")
        .withColumn(out, (F.col("_sum_off") + F.coalesce(F.sum(value_col).over(before_row), F.lit(0))).cast("long"))
        .drop(blk, "_sum_off")
    )


def global_rank(df: DataFrame, order_cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order of ``order_cols``.

    The rows are range-partitioned and sorted by Spark's distributed sort; each
    sorted partition ranks its own rows, and partition offsets come from the
    per-partition counts (one small row per partition).  No task ever holds
    more than its own range.  The sorted rows are written to the shared folder
    once: ranges are drawn from a sample, and computing them a second time for
    the counts could draw others.
    """
    part = "_rank_part"
    path = f"{shared_dir(df.sparkSession)}/ranked-{uuid.uuid4().hex[:12]}"
    df.repartitionByRange(*order_cols).withColumn(part, F.spark_partition_id()).write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_rank_n"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("_rank_n").over(earlier), F.lit(0)).alias("_rank_off"))
    local = Window.partitionBy(part).orderBy(*order_cols)
    return (
        ordered.join(F.broadcast(offsets), part)
        .withColumn(out, (F.col("_rank_off") + F.row_number().over(local)).cast("long"))
        .drop(part, "_rank_off")
    )
