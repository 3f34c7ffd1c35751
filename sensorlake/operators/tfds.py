"""Episode-shard recordings: JSON manifests plus TFRecord shards, one nested episode per record.

An episode's global index is the exclusive running sum of the train shard
lengths (absent shards included) plus the record's position in its shard.  A
sequence is one episode, named ``fractal_rt1_train_ep<index>``.  Steps have no
clock of their own and get a synthetic 3 Hz time that restarts in each episode.

Steps are exploded with ``posexplode(arrays_zip(...))`` over only the leaves a
job needs: each step becomes its own small struct, so a long episode with large
images is never copied once per step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sensorlake.functions.arrays import as_list
from sensorlake.functions.names import file_name, parent_dir
from sensorlake.functions.time import step_clock_ns
from sensorlake.operators.files import SHARD_PATTERN

DATASET_ID = "fractal_rt1"
STEP_RATE_HZ = 3.0

_INFO_SCHEMA = "struct<splits: array<struct<name: string, shardLengths: array<string>, numExamples: string>>>"


def _manifest(manifests: DataFrame, file: str) -> DataFrame:
    return manifests.where(F.col("file_name") == file).dropDuplicates(["root", "file_name"])


def train_split(manifests: DataFrame) -> DataFrame:
    """Per root with a ``dataset_info.json``: its train split (``split`` null when absent)."""
    info = _manifest(manifests, "dataset_info.json").select("root", F.from_json("content", _INFO_SCHEMA).alias("info"))
    return info.select("root", F.get(F.filter("info.splits", lambda s: s["name"] == "train"), 0).alias("split"))


def split_size(manifests: DataFrame) -> DataFrame:
    """Episodes of each root's train split: the sum of shard lengths, else ``numExamples``."""
    split = train_split(manifests)
    lengths = F.transform(F.col("split.shardLengths"), lambda x: x.try_cast("long"))
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    n = F.when(F.col("split").isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.nullif(total, F.lit(0)), F.col("split.numExamples").try_cast("long"), F.lit(0).cast("long"))
    )
    return split.select(
        "root",
        n.alias("n_episodes"),
        F.when(F.col("split").isNull(), F.lit("no train split")).alias("error"),
    )


def shard_lengths(manifests: DataFrame) -> DataFrame:
    """One row per listed train shard: ``root, shard, n_records, first_episode``.

    ``first_episode`` is the exclusive running sum of the lengths of lower shards,
    absent shards included.  A root lists at most a few thousand shards, so the
    running sum is a window per root over that small table.
    """
    split = train_split(manifests).where(F.col("split.shardLengths").isNotNull())
    rows = split.select("root", F.posexplode("split.shardLengths").alias("shard", "n_text")).select(
        "root", F.col("shard").cast("int").alias("shard"), F.col("n_text").try_cast("long").alias("n_records")
    )
    before = Window.partitionBy("root").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("first_episode", F.coalesce(F.sum("n_records").over(before), F.lit(0)).cast("long"))


def shard_files(files: DataFrame) -> DataFrame:
    """Train shard files on disk: ``root`` (their folder), ``shard``, ``shard_path``, ``length``."""
    name = file_name(F.col("path"))
    return files.where(name.rlike(SHARD_PATTERN)).select(
        parent_dir(F.col("path"), 1).alias("root"),
        F.regexp_extract(name, SHARD_PATTERN, 1).cast("int").alias("shard"),
        F.col("path").alias("shard_path"),
        "length",
    )


def present_shards(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Listed train shards with whether their file is on disk."""
    on_disk = shard_files(files).select("root", "shard").distinct().withColumn("hit", F.lit(True))
    return (
        shard_lengths(manifests)
        .join(on_disk, ["root", "shard"], "left")
        .select("root", "shard", "n_records", F.coalesce("hit", F.lit(False)).alias("present"), "first_episode")
    )


def available_episodes(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Global indices of train episodes whose shard is on disk: ``root, shard, episode_index``.

    Without shard lengths the indices are ``0..numExamples-1`` with a null shard.
    """
    listed = present_shards(manifests, files).where(F.col("present") & (F.col("n_records") > 0)).select(
        "root",
        "shard",
        F.explode(F.sequence(F.col("first_episode"), F.col("first_episode") + F.col("n_records") - 1)).alias(
            "episode_index"
        ),
    )
    split = train_split(manifests)
    unlisted = (
        split.where(F.col("split").isNotNull() & F.col("split.shardLengths").isNull())
        .select("root", F.col("split.numExamples").try_cast("long").alias("n"))
        .where(F.col("n") > 0)
        .select(
            "root",
            F.lit(None).cast("int").alias("shard"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("episode_index"),
        )
    )
    return listed.unionByName(unlisted)


def episode_sequence_name(index: Column) -> Column:
    return F.concat(F.lit("fractal_rt1_train_ep"), index.cast("string"))


def step_count() -> Column:
    """``n_steps`` of an episode record: the length of its ``is_first`` flags."""
    return F.coalesce(F.size("steps.is_first"), F.lit(0)).cast("long").alias("n_steps")


def episodes(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Episode records with ``root``, ``shard``, ``episode_index`` and ``sequence_name``.

    Each record stands in ``records`` once.
    """
    shard_name = file_name(F.col("shard_path"))
    recs = records.select(
        parent_dir(F.col("shard_path"), 1).alias("root"),
        F.regexp_extract(shard_name, r"-(\d{5})-of-\d{5}$", 1).cast("int").alias("shard"),
        "shard_path",
        "record_ordinal",
        "steps",
    )
    offsets = shard_lengths(manifests).select("root", "shard", "first_episode")
    return (
        recs.join(offsets, ["root", "shard"], "left")
        .withColumn("episode_index", F.coalesce("first_episode", F.lit(0)) + F.col("record_ordinal"))
        .withColumn("sequence_name", episode_sequence_name(F.col("episode_index")))
        .withColumn("n_steps", step_count())
        .drop("first_episode")
    )


def leaf_paths(dtype: DataType, prefix: str = "") -> list[str]:
    """Dotted paths of every leaf under a struct type."""
    out = []
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            out += leaf_paths(f.dataType, f"{prefix}{f.name}.") if isinstance(f.dataType, StructType) else [prefix + f.name]
    return out


def leaf_type(dtype: DataType, path: str) -> DataType:
    for part in path.split("."):
        dtype = dtype[part].dataType
    return dtype


def _alias(path: str) -> str:
    return path.replace(".", "__")


def step_numbers() -> Column:
    """The positions of an episode's steps, so that a null or short leaf leaves its steps in place."""
    return F.when(F.col("n_steps") > 0, F.sequence(F.lit(1), F.col("n_steps").cast("int"))).otherwise(F.array().cast("array<int>"))


def zip_leaves(leaves: dict[str, Column], schema: dict) -> Column:
    """Leaves side by side with the step numbers; a null leaf counts as one without values."""
    filled = [F.coalesce(c, F.array().cast(schema[n])).alias(n) for n, c in leaves.items()]
    return F.arrays_zip(step_numbers().alias("_number"), *filled)


def explode_leaves(eps: DataFrame, paths: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per step ``s < n_steps`` with each requested leaf's value at ``s`` (null when the leaf is short).

    Also adds ``step`` and ``timestamp_ns``; ``carry`` names small episode-level
    columns to keep on every step row.
    """
    carry = carry or []
    cols = [F.col(f"steps.{p}").alias(_alias(p)) for p in paths]
    base = eps.select("sequence_name", "episode_index", "n_steps", *carry, *cols)
    zipped = zip_leaves({_alias(p): F.col(_alias(p)) for p in paths}, {_alias(p): base.schema[_alias(p)].dataType for p in paths})
    return (
        base.select("sequence_name", "episode_index", "n_steps", *carry, F.posexplode(zipped).alias("step", "v"))
        .where(F.col("step") < F.col("n_steps"))
        .select(
            "sequence_name",
            "episode_index",
            "n_steps",
            *carry,
            F.col("step").cast("long").alias("step"),
            step_clock_ns(F.col("step"), STEP_RATE_HZ).alias("timestamp_ns"),
            *[F.col(f"v.{_alias(p)}").alias(_alias(p)) for p in paths],
        )
    )


def explode_steps(eps: DataFrame) -> DataFrame:
    """One row per step with the step flags and the number of leaves too short to cover it."""
    steps_type = eps.schema["steps"].dataType
    leaves = leaf_paths(steps_type)
    flags = ["is_first", "is_last", "is_terminal", "reward"]
    sizes = F.array(*[F.coalesce(F.size(F.col(f"steps.{p}")), F.lit(0)) for p in leaves])
    base = eps.select(
        "sequence_name",
        "episode_index",
        "n_steps",
        sizes.alias("sizes"),
        zip_leaves({n: F.col(f"steps.{n}") for n in flags}, {n: steps_type[n].dataType for n in flags}).alias("z"),
    )
    return (
        base.select("sequence_name", "episode_index", "n_steps", "sizes", F.posexplode("z").alias("step", "v"))
        .where(F.col("step") < F.col("n_steps"))
        .select(
            "sequence_name",
            "episode_index",
            F.col("step").cast("long").alias("step"),
            step_clock_ns(F.col("step"), STEP_RATE_HZ).alias("timestamp_ns"),
            F.col("v.is_first").alias("is_first"),
            F.col("v.is_last").alias("is_last"),
            F.col("v.is_terminal").alias("is_terminal"),
            F.col("v.reward").cast("float").alias("reward"),
            F.size(F.filter("sizes", lambda n: n < F.col("step") + 1)).cast("int").alias("short_leaves"),
        )
    )


# Topic names are 'step/' + the feature path under steps, with '/' for '.'.
BOOL_FEATURES = ["is_first", "is_last", "is_terminal"]
FLOAT_FEATURES = [
    "reward",
    "action.base_displacement_vertical_rotation",
    "action.gripper_closedness_action",
    "observation.gripper_closed",
    "observation.gripper_closedness_commanded",
    "observation.height_to_bottom",
]
STRING_FEATURES = ["observation.natural_language_instruction"]

# Geometry features: target ontology and the source positions of the target fields in order.
GEOMETRY_FEATURES: dict[str, tuple[str, list[int]]] = {
    "action.base_displacement_vector": ("Vector2d", [0, 1]),
    "action.rotation_delta": ("Vector3d", [0, 1, 2]),
    "action.world_vector": ("Vector3d", [0, 1, 2]),
    "observation.rotation_delta_to_go": ("Vector3d", [0, 1, 2]),
    "observation.vector_to_go": ("Vector3d", [0, 1, 2]),
    # Stored w first; the target quaternion is x, y, z, w.
    "observation.orientation_start": ("Quaternion", [1, 2, 3, 0]),
    "observation.src_rotation": ("Quaternion", [1, 2, 3, 0]),
    # Position x, y, z then quaternion x, y, z, w.
    "observation.base_pose_tool_reached": ("Pose", [0, 1, 2, 3, 4, 5, 6]),
    "observation.orientation_box": ("Vector3dBounds", [0, 1, 2, 3, 4, 5]),
    "observation.robot_orientation_positions_box": ("Vector3dFrame", [0, 1, 2, 3, 4, 5, 6, 7, 8]),
    "observation.workspace_bounds": ("WorkspaceBounds", [0, 1, 2, 3, 4, 5, 6, 7, 8]),
}
TERMINATE_FEATURE = "action.terminate_episode"
EMBEDDING_FEATURE = "observation.natural_language_embedding"
IMAGE_FEATURE = "observation.image"

# Topic -> ontology of all 24 per-step topics.
TOPIC_ONTOLOGY: dict[str, str] = {
    **{f"step/{p.replace('.', '/')}": "Boolean" for p in BOOL_FEATURES},
    **{f"step/{p.replace('.', '/')}": "Floating32" for p in FLOAT_FEATURES},
    **{f"step/{p.replace('.', '/')}": "String" for p in STRING_FEATURES},
    **{f"step/{p.replace('.', '/')}": o for p, (o, _) in GEOMETRY_FEATURES.items()},
    f"step/{TERMINATE_FEATURE.replace('.', '/')}": "TerminateEpisode",
    f"step/{EMBEDDING_FEATURE.replace('.', '/')}": "TextEmbedding",
    f"step/{IMAGE_FEATURE.replace('.', '/')}": "CompressedImage",
}
TOPIC_FEATURE = {t: t[len("step/"):].replace("/", ".") for t in TOPIC_ONTOLOGY}


def topic_of(feature: str) -> str:
    return "step/" + feature.replace(".", "/")


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def scalar_steps(eps: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Boolean, single-float and instruction-text topics, one row per topic and step present in its leaf.

    Only the leaves of ``features`` are read (default: all of these topics).
    """
    steps_type = eps.schema["steps"].dataType
    feats = features or BOOL_FEATURES + FLOAT_FEATURES + STRING_FEATURES
    lens = F.array(*[F.coalesce(F.size(F.col(f"steps.{p}")), F.lit(0)) for p in feats])
    per_step = explode_leaves(eps.withColumn("_lens", lens), feats, carry=["_lens"])
    entries = []
    null_b, null_f, null_s = (F.lit(None).cast(t) for t in ("boolean", "float", "string"))
    for i, p in enumerate(feats):
        v = F.col(_alias(p))
        if p in BOOL_FEATURES:
            vals = (v.cast("boolean"), null_f, null_s)
        elif p in FLOAT_FEATURES:
            t = leaf_type(steps_type, p)
            first = F.when(F.size(v) > 0, F.get(v, 0)).otherwise(F.lit(0.0)) if isinstance(t.elementType, ArrayType) else v
            vals = (null_b, first.cast("float"), null_s)
        else:
            vals = (null_b, null_f, decode_utf8(v))
        entries.append(
            F.struct(
                F.lit(topic_of(p)).alias("topic"),
                (F.col("step") < F.get(F.col("_lens"), i)).alias("present"),
                vals[0].alias("bool_value"),
                vals[1].alias("float_value"),
                vals[2].alias("string_value"),
            )
        )
    return (
        per_step.select("sequence_name", "step", "timestamp_ns", F.inline(F.array(*entries)))
        .where("present")
        .drop("present")
    )


def geometry_steps(eps: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Vector, quaternion, pose and box topics: ``values`` in the target layout, null where v is short.

    Only the leaves of ``features`` are read (default: all of these topics).
    """
    steps_type = eps.schema["steps"].dataType
    feats = features or list(GEOMETRY_FEATURES)
    per_step = explode_leaves(eps, feats)
    entries = []
    for p in feats:
        layout = GEOMETRY_FEATURES[p][1]
        v = as_list(F.col(_alias(p)), leaf_type(steps_type, p).elementType)
        vals = F.array(*[F.get(v, i) for i in layout])
        entries.append(
            F.struct(F.lit(topic_of(p)).alias("topic"), F.col(_alias(p)).isNotNull().alias("present"), vals.alias("values"))
        )
    return (
        per_step.select("sequence_name", "step", "timestamp_ns", F.inline(F.array(*entries)))
        .where("present")
        .drop("present")
    )


def terminate_steps(eps: DataFrame) -> DataFrame:
    """The three-integer terminate action per step; other lengths are ``bad_length`` errors."""
    per_step = explode_leaves(eps, [TERMINATE_FEATURE])
    v = F.col(_alias(TERMINATE_FEATURE)).cast("array<int>")
    return per_step.select(
        "sequence_name",
        "step",
        "timestamp_ns",
        v.alias("terminate_episode"),
        F.when(~F.coalesce(F.size(v) == 3, F.lit(False)), F.lit("bad_length")).alias("error"),
    )


def embedding_steps(eps: DataFrame) -> DataFrame:
    """The instruction embedding per step; an absent vector becomes empty."""
    per_step = explode_leaves(eps, [EMBEDDING_FEATURE])
    v = F.coalesce(F.col(_alias(EMBEDDING_FEATURE)).cast("array<float>"), F.array().cast("array<float>"))
    return per_step.select("sequence_name", "step", "timestamp_ns", v.alias("values"), F.size(v).cast("int").alias("dims"))


def image_steps(eps: DataFrame) -> DataFrame:
    """Camera images per step as stored (already-encoded bytes keep their format)."""
    per_step = explode_leaves(eps, [IMAGE_FEATURE])
    img = F.col(_alias(IMAGE_FEATURE))
    fmt = (
        F.when(F.substring(img, 1, 3) == F.unhex(F.lit("FFD8FF")), F.lit("jpeg"))
        .when(F.substring(img, 1, 4) == F.unhex(F.lit("89504E47")), F.lit("png"))
        .otherwise(F.lit("raw"))
    )
    return per_step.where(img.isNotNull()).select("sequence_name", "step", "timestamp_ns", img.alias("image"), fmt.alias("format"))


def step_field(eps: DataFrame, feature: str = "observation.vector_to_go") -> DataFrame:
    """One dotted-path feature per step, flattened row-major to doubles (a scalar becomes one element)."""
    steps_type = eps.schema["steps"].dataType
    per_step = explode_leaves(eps, [feature])
    v = F.col(_alias(feature))
    return per_step.where(v.isNotNull()).select(
        "sequence_name", "step", "timestamp_ns", as_list(v, leaf_type(steps_type, feature).elementType).alias("values")
    )


def episode_field(eps: DataFrame) -> DataFrame:
    """One row per episode at time zero: step count and the first step's instruction."""
    instr = F.col(f"steps.{STRING_FEATURES[0]}")
    return eps.select(
        "sequence_name",
        F.lit(0).cast("long").alias("timestamp_ns"),
        F.col("n_steps"),
        F.when(F.col("n_steps") > 0, decode_utf8(F.get(instr, 0))).alias("first_instruction"),
    )


def topic_counts(eps: DataFrame) -> DataFrame:
    """Messages each episode yields per topic: the leaf length, capped at the step count."""
    entries = [
        F.struct(
            F.lit(t).alias("topic"),
            F.least(F.coalesce(F.size(F.col(f"steps.{f}")), F.lit(0)), F.col("n_steps")).cast("long").alias("expected"),
        )
        for t, f in TOPIC_FEATURE.items()
    ]
    return eps.select("sequence_name", "episode_index", "n_steps", F.inline(F.array(*entries)))


def _walk(node: dict, path: list[str], out: list[tuple[str, str, list[int]]]) -> None:
    children = (node.get("featuresDict") or {}).get("features")
    inner = (node.get("sequence") or {}).get("feature")
    if children:
        for key, child in children.items():
            _walk(child, path + [key], out)
    elif inner:
        _walk(inner, path, out)
    else:
        spec = node.get("tensor") or node.get("image") or {}
        dims = (spec.get("shape") or {}).get("dimensions") or []
        out.append((".".join(path), spec.get("dtype"), [int(d) for d in dims]))


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for root, content in zip(pdf["root"], pdf["content"]):
            leaves: list[tuple[str, str, list[int]]] = []
            try:
                _walk(json.loads(content), [], leaves)
            except (ValueError, AttributeError, TypeError):
                leaves = []
            rows += [(root, p, d, s) for p, d, s in leaves]
        yield pd.DataFrame(rows, columns=["root", "feature_path", "dtype", "shape"])


def scan_feature_catalog(manifests: DataFrame) -> DataFrame:
    """Flatten each root's feature manifest into dotted leaf paths with dtype and shape.

    The feature tree has no fixed depth, so each manifest document is walked by a
    small Python helper inside ``mapInPandas``; documents are spread over tasks.
    """
    docs = _manifest(manifests, "features.json").select("root", "content")
    return docs.mapInPandas(_feature_rows, "root string, feature_path string, dtype string, shape array<bigint>")
