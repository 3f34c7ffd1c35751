"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents with equal texts form a group, and groups are linked by the lines they share.
Each group starts with a random shard as its label.  In each round every line finds the
label most of its groups have, and every group wants the label its lines speak for most;
the fewer groups share a line, the more it says about what belongs together.  A shard takes in only as many rows as its quota has room for.  At last documents are put
in order of label and group, and shards are equal cuts of that order: row counts differ
by one at most, and only groups at a cut, or larger than a shard, are divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.spread import join_groups, per_piece, with_pieces
from sensorlake.llm.storage import stage

#: Room of a shard while labels move, as a multiple of its share.
SLACK = 1.1


def shared_lines(docs: DataFrame) -> DataFrame:
    """``(group, line)`` for each line that stands in at least two groups, with the line's ``pieces`` and the link's ``piece``."""
    lines = docs.select("group", F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    pairs = stage(lines.select("group", F.xxhash64("line").alias("line")).distinct(), "text-lines")
    shared = stage(pairs.groupBy("line").agg(F.count("*").alias("n")).where("n > 1"), "line-counts")
    return join_groups(pairs, with_pieces(shared), "line", by="group").select("group", "line", "pieces", "piece")


def propagate(groups: DataFrame, links: DataFrame, shards: int, rounds: int) -> DataFrame:
    """``(group, n, label)`` after some rounds of moves under quotas."""
    labels = stage(groups.withColumn("label", F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int")), "shard-labels")
    room = SLACK * (labels.agg(F.sum("n")).first()[0] or 0) / shards
    for turn in range(rounds):
        votes = links.join(labels, "group").groupBy("line", "pieces", "label").count()
        weight = (F.max("count") / F.sum("count") / F.sqrt(F.sum("count"))).alias("weight")  # agreement and rarity
        spoken = votes.groupBy("line", "pieces").agg(F.max_by("label", F.struct("count", "label")).alias("wish"), weight)
        wishes = links.join(per_piece(spoken).drop("pieces"), ["line", "piece"]).groupBy("group", "wish").agg(F.sum("weight").alias("weight"))
        wishes = wishes.groupBy("group").agg(F.max_by("wish", F.struct("weight", "wish")).alias("wish"))
        wanted = stage(labels.join(wishes, "group", "left").withColumn("wish", F.coalesce("wish", "label")), "shard-wishes")
        stay = F.when(F.col("wish") == F.col("label"), F.col("n")).otherwise(0)
        quota = wanted.groupBy("wish").agg(F.sum(stay).alias("stay"), F.sum(F.col("n") - stay).alias("come"))  # a row for each shard
        share = ((room - F.col("stay")) / F.col("come")).alias("share")
        draw = F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = wanted.join(F.broadcast(quota.select("wish", F.when(F.col("come") > 0, share).otherwise(1).alias("share"))), "wish")
        labels = stage(moved.select("group", "n", F.when(draw < F.col("share"), F.col("wish")).otherwise(F.col("label")).alias("label")), "shard-labels")
    return labels


def assign_shards(docs: DataFrame, shards: int, text: str = "text", keep: list[str] | None = None, rounds: int = 3) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with its ``shard``, ``slot`` within the shard, and ``text_group``.

    Null texts form one group with empty ones.  Slots count from 0 without gaps.  Fewer rows than shards leave shards empty.
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("shard", "slot", "text_group")]
    own = docs.select(F.struct(*kept).alias("row"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("_text"))
    texts = own.select(F.xxhash64("_text").alias("group"), F.col("_text").alias("text"))
    groups = texts.groupBy("group").agg(F.count("*").alias("n"))
    labels = propagate(groups, stage(shared_lines(texts), "shared-lines"), shards, rounds)
    total = labels.agg(F.sum("n")).first()[0] or 0
    # Documents are ordered within buckets and buckets among each other.
    fine = 4 * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    part = F.pmod(F.xxhash64("group", F.lit("bucket")), F.lit(fine)).alias("part")
    bucket = F.struct("label", part, F.when(F.col("pieces") > 1, F.col("group")).alias("large"))
    labels = with_pieces(labels).select("group", bucket.alias("bucket"), "pieces")
    rows = join_groups(own.withColumn("group", F.xxhash64("_text")).drop("_text"), labels, "group", by="row")
    rows = stage(rows.select("row", "group", F.struct("bucket", "piece").alias("bucket")), "shard-rows")
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("bucket").count().select("bucket", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("group", F.xxhash64("row"))) - 1
    placed = rows.withColumn("place", place).join(F.broadcast(offsets), "bucket").withColumn("place", F.col("place") + F.col("before"))
    shard = F.expr(f"place * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard.cast("int"))
    return placed.select("row.*", "shard", (F.col("place") - first).cast("bigint").alias("slot"), F.col("group").alias("text_group"))
