"""Recording roots: file listings, format detection and file-per-sequence discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import file_name, file_stem, normalize_topic, parent_dir

# Topics that identify a multimodal bag recording: one bag must carry all three.
MML_SIGNATURE = ["/allegro_hand_right/joint_states", "/iiwa/TorqueController/command", "/tekscan/frame"]

# File name of episode shards of the train split, with its shard number.
SHARD_PATTERN = r"^fractal20220817_data-train\.tfrecord-(\d{5})-of-(\d{5})$"
SHARD_PREFIX = "fractal20220817_data-train.tfrecord-"

# Detected dataset ids, in detection precedence.
DATASET_PRECEDENCE = ["fractal_rt1", "reassemble", "mml", "droid"]


def with_rel_path(files: DataFrame) -> DataFrame:
    """Add ``rel_path`` (path after ``root/``) for files under their root, and drop the others."""
    prefix = F.concat(F.col("root"), F.lit("/"))
    return files.where(F.col("path").startswith(prefix)).withColumn(
        "rel_path", F.expr("substring(path, length(root) + 2)")
    )


def is_step_data_file(rel_path: Column) -> Column:
    """A ``.parquet`` file, not named ``._*``, with no root-relative component ``meta``."""
    return (
        rel_path.endswith(".parquet")
        & ~file_name(rel_path).startswith("._")
        & ~F.array_contains(F.split(rel_path, "/"), "meta")
    )


def filter_data_files(files: DataFrame) -> DataFrame:
    """Step-table data files of each root, at any depth."""
    return with_rel_path(files).where(is_step_data_file(F.col("rel_path"))).select("root", "path", "rel_path")


def discover_files(files: DataFrame) -> DataFrame:
    """One sequence per top-level ``.h5`` or ``.bag`` file of a root, with its size.

    Resource-fork junk (``._*``) is dropped for bags only, as the bag reader does.
    """
    rel = with_rel_path(files)
    name = F.col("rel_path")
    top = ~name.contains("/")
    h5 = top & name.endswith(".h5")
    bag = top & name.endswith(".bag") & ~name.startswith("._")
    return rel.where(h5 | bag).select(
        "root",
        "path",
        F.concat(F.when(h5, F.lit("reassemble_")).otherwise(F.lit("mml_")), file_stem(F.col("path"))).alias(
            "sequence_name"
        ),
        "length",
        F.when(h5, F.lit("reassemble")).otherwise(F.lit("mml")).alias("dataset_id"),
    )


def bag_signature_matches(bag_messages: DataFrame) -> DataFrame:
    """Bags that carry all signature topics: ``(bag_path)``.

    Messages are first reduced to distinct (bag, signature topic) pairs with a
    partial aggregate, so a huge bag costs one small row per topic.
    """
    topics = (
        bag_messages.select("bag_path", normalize_topic(F.col("topic")).alias("topic"))
        .where(F.col("topic").isin(MML_SIGNATURE))
        .distinct()
    )
    return topics.groupBy("bag_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(MML_SIGNATURE)).select(
        "bag_path"
    )


def match_signature(files: DataFrame, bag_messages: DataFrame) -> DataFrame:
    """Per root with at least one ``.bag`` file: whether any one bag carries all signature topics."""
    bags = with_rel_path(files).where(F.col("path").endswith(".bag")).select("root", F.col("path").alias("bag_path"))
    matched = bag_signature_matches(bag_messages).withColumn("hit", F.lit(1))
    return (
        bags.join(matched, "bag_path", "left")
        .groupBy("root")
        .agg(F.count("hit").alias("bags_matching"))
        .select("root", (F.col("bags_matching") > 0).alias("matches"), "bags_matching")
    )


def detect_format(files: DataFrame, bag_messages: DataFrame) -> DataFrame:
    """Dataset id of each root by fixed precedence of file signatures; null when nothing matches.

    Order: episode-shard manifests plus a train shard in the root or a child
    folder; an ``.h5`` file directly under the root; a bag with the multimodal
    signature; a step-table data file anywhere under the root.
    """
    rel = with_rel_path(files)
    name = file_name(F.col("path"))
    folder = parent_dir(F.col("rel_path"), 1)
    depth_ok = ~F.col("rel_path").contains("/") | ~folder.contains("/")
    tfds_dirs = (
        rel.where(depth_ok)
        .groupBy("root", folder.alias("folder"))
        .agg(
            F.bool_or(name == "dataset_info.json").alias("has_info"),
            F.bool_or(name == "features.json").alias("has_features"),
            F.bool_or(name.startswith(SHARD_PREFIX)).alias("has_shard"),
        )
        .groupBy("root")
        .agg(F.bool_or(F.col("has_info") & F.col("has_features") & F.col("has_shard")).alias("is_rt1"))
    )
    per_root = rel.groupBy("root").agg(
        F.bool_or(~F.col("rel_path").contains("/") & F.col("rel_path").endswith(".h5")).alias("is_reassemble"),
        F.bool_or(is_step_data_file(F.col("rel_path"))).alias("is_droid"),
    )
    mml = match_signature(files, bag_messages).select("root", F.col("matches").alias("is_mml"))
    roots = files.select("root").distinct()
    flags = roots.join(tfds_dirs, "root", "left").join(per_root, "root", "left").join(mml, "root", "left")
    dataset = (
        F.when(F.coalesce("is_rt1", F.lit(False)), F.lit("fractal_rt1"))
        .when(F.coalesce("is_reassemble", F.lit(False)), F.lit("reassemble"))
        .when(F.coalesce("is_mml", F.lit(False)), F.lit("mml"))
        .when(F.coalesce("is_droid", F.lit(False)), F.lit("droid"))
    )
    return flags.select("root", dataset.alias("dataset_id"))


#: Datasets by the word their root folders begin with.
NAMED_DATASETS = {"droid": "droid", "reassemble": "reassemble", "fractal": "fractal_rt1", "mml": "mml"}


def named_format(files: DataFrame) -> DataFrame:
    """``root, dataset_id`` by the root folder's name up to its first ``_``; other words stay as they are."""
    word = F.substring_index(F.substring_index("root", "/", -1), "_", 1)
    known = F.create_map(*(F.lit(x) for pair in NAMED_DATASETS.items() for x in pair))
    return files.select("root").distinct().select("root", F.coalesce(known[word], word).alias("dataset_id"))
