"""Results that must not depend on the size of the input or on absent values."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.operators import tfds
from sensorlake.operators.ordering import global_rank
from sensorlake.plans import summary
from sensorlake.sources.tables import read_table


def test_global_rank_gives_every_ordinal_once(spark) -> None:
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        n = 400_000
        rows = spark.range(n).select(F.format_string("episode-%09d", F.pmod(F.col("id") * 7919, F.lit(n))).alias("name"))
        ranked = global_rank(rows, ["name"], "ordinal")
        right = F.col("ordinal") == F.substring("name", 9, 9).cast("long") + 1
        assert ranked.agg(F.count("*"), F.countDistinct("ordinal"), F.count_if(right)).first() == (n, n, n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_null_leaves_keep_the_steps_of_an_episode(spark, sf01: str) -> None:
    records, manifests = read_table(spark, sf01, "rt1_episodes"), read_table(spark, sf01, "tfds_manifests")
    whole = tfds.episodes(records, manifests)
    lacking = whole.withColumn("steps", F.col("steps").withField("reward", F.lit(None).cast(records.schema["steps"].dataType["reward"].dataType)))
    assert tfds.explode_steps(lacking).count() == tfds.explode_steps(whole).count() > 0
    n_rewards = tfds.scalar_steps(whole).where("topic = 'step/reward' or topic like '%/reward'").count()
    assert tfds.scalar_steps(lacking).count() == tfds.scalar_steps(whole).count() - n_rewards
    assert tfds.embedding_steps(lacking).count() == tfds.explode_steps(whole).count()


def test_episodes_of_equal_file_names_are_summed_up_apart(spark, sf01: str) -> None:
    steps = read_table(spark, sf01, "droid_steps").where("episode_index is not null")
    assert summary.episode_pose_summary(spark, sf01).count() == steps.select("source_path", "episode_index").distinct().count()
