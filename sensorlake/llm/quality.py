"""Keep documents that read like trusted text, by their perplexity under a Kneser-Ney model of it.

The counts of the trusted text lie in shards of sorted n-gram keys.  A scoring task
sorts the keys of its own documents and joins them with one shard after another, so
no task holds the whole table.  How surprising good text is differs by language, so
each language has its own limit, taken from quantiles of trusted documents that the
model has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import language_model
from sensorlake.llm.storage import stage

#: Most trusted documents to learn from.  Their ids are broadcast; the limits rest on all others.
MAX_LEARNT = 100_000
#: Fewest sampled documents that give a language a limit: of fewer, none lies above the upper decile.
LEAST_SAMPLE = 10


def trusted_ids(labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Ids labelled as of good quality and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(doc_id).distinct()


def split_trusted(trusted: DataFrame, doc_id: str = "doc_id", most: int = MAX_LEARNT) -> tuple[DataFrame, DataFrame]:
    """Ids to learn from, and all other trusted ids: the sample that limits are taken from.

    Nine tenths are learnt from, but at most ``most``, drawn by a hash of the id.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(10))
    learnt = trusted.select(doc_id).where(draw != 0).orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    return learnt, trusted.select(doc_id).join(F.broadcast(learnt), doc_id, "left_anti")


def limits(sample: DataFrame, language: str = "lang", spread: float = 2.0, least: int = LEAST_SAMPLE) -> DataFrame:
    """The ``limit`` of each language: the upper decile of its sample's ``log_perplexity``, and ``spread`` times its distance from the median more.

    Languages of fewer than ``least`` sampled documents are left out.  The row of a null language has the limit of all
    languages together.
    """
    quantiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.5), F.lit(0.9)), 1000)
    found = sample.rollup(language).agg(quantiles.alias("q"), F.count("*").alias("n"), F.grouping(language).alias("all"))
    found = found.where((F.col(language).isNotNull() | (F.col("all") == 1)) & (F.col("n") >= least))
    return found.select(language, (F.col("q")[1] + spread * (F.col("q")[1] - F.col("q")[0])).alias("limit"))


def classify(
    docs: DataFrame, trusted: DataFrame, language: str = "lang", keep: list[str] | None = None, doc_id: str = "doc_id", text: str = "text", most: int = MAX_LEARNT
) -> DataFrame:
    """``keep`` columns of every document (default: all) with ``log_perplexity`` (log10, a token), the ``limit`` of its language, and ``keep``.

    A document is kept if its perplexity is within the limit.  Null and empty texts are judged by their end mark
    alone.  A language with too small a trusted sample has no limit, as the model hardly knows its words, and all its
    documents are kept.  Documents without a language are judged by the limit of all languages together.
    """
    kept = [c for c in (keep or docs.columns) if c not in ("log_perplexity", "limit", "keep")]
    learnt, sample = split_trusted(trusted, doc_id, most)
    model = language_model.train(docs.join(F.broadcast(learnt), doc_id, "left_semi"), text)
    scored = language_model.score(docs, model, text, list(dict.fromkeys([*kept, language, doc_id])))
    scored = stage(scored.withColumn("log_perplexity", -F.col("score") / F.col("n_tokens")).drop(*language_model.SCORES), "perplexities")
    sampled = scored.select(doc_id, language, "log_perplexity").join(sample, doc_id, "left_semi")
    found = stage(limits(sampled, language).withColumnRenamed(language, "_language"), "limits")  # a row for each language
    judged = scored.join(F.broadcast(found), scored[language].eqNullSafe(found["_language"]), "left")
    return judged.select(*kept, "log_perplexity", "limit", F.coalesce(F.col("log_perplexity") <= F.col("limit"), F.lit(True)).alias("keep"))
