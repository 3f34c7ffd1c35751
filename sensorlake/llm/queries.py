"""The corpus operators over a folder of tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, decontamination, language_model, license_scan, personal_data, quality, repeats, sharding, simhash, warc, whitening
from sensorlake.llm.storage import new_folder
from sensorlake.sources.tables import read_table

N_SHARDS = 40


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints of 4-word shingles differ in 4 bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that stand in documents, a row for each document and item."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_items(docs.select("doc_id", "text"), items).select("doc_id", F.explode("matches").alias("match"))
    return found.select("doc_id", "match.*")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them, beside a baseline of word frequencies."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out"))
    return language_model.score(docs, language_model.train(docs.where("not held_out")), keep=["doc_id", "held_out"])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put documents into 40 shards of equal row counts that keep equal and similar texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, N_SHARDS, keep=["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "text_group"
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label documents by the licences they name, and by the licence wording they carry."""
    docs = read_table(spark, tables_dir, "documents")
    n_names = len(license_scan.PHRASES)
    found = license_scan.scan(docs, license_scan.PHRASES + license_scan.TEMPLATES, keep=["doc_id"])
    names = F.filter("findings", lambda f: f["template"] < n_names)
    firsts = F.transform(names, lambda f: f["first"])
    join = lambda findings: F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")
    covered = F.aggregate(  # findings are in order of their first words
        "findings",
        F.struct(F.lit(-1).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda done, f: F.struct(
            F.greatest(done["last"], f["last"]).alias("last"),
            (done["n"] + F.greatest(f["last"] - F.greatest(done["last"], f["first"] - 1), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        join(names).alias("base_labels"),
        join(F.col("findings")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate personal data in documents: what rules are sure of, and what the model adds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    names = F.array(*(F.lit(k) for k in personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["first"], s["last"])), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k) for k in personal_data.RULES),
        F.sha2(listed("rule_spans").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def documents_of_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that read like trusted text of their language, with their perplexity."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.classify(docs, quality.trusted_ids(labels), keep=["doc_id", "lang"]).where("keep")


def tokens_of_folder(folder: str | None = None) -> list[bytes]:
    """The multilingual rank file of a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    tokens = tokens_of_folder()
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), tokens, keep=["doc_id"])
    return bpe.decode(encoded, tokens).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run of repeated words, with digests of all its runs and of its text without them."""
    runs = F.col("runs")
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    found = repeats.collapse(docs.select("doc_id", "text"), keep=["doc_id"]).withColumn("longest", longest)
    length = -F.col("longest.size")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.floor(1000 * length / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, equal ones once, and list what the archives hold."""
    folder = new_folder(spark, "warc")
    warc.write(read_table(spark, tables_dir, "pages"), folder, name="page_id", payload="html")
    found = warc.captures(warc.read(spark, folder))
    number = lambda c: F.col(c).try_cast("bigint")
    return found.select(number("name").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 principal components of all embeddings, scaled to unit variance: a row for each vector and component."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x"))
    model = whitening.fit(rows, "x", most=16)
    found = whitening.whiten(rows, "x", model, keep=["vec_id"])
    explained = F.array(*(F.lit(float(e)) for e in model.explained)) if model else F.lit(None).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model and model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model and model.identity_error).cast("double").alias("identity_error"),
    )
