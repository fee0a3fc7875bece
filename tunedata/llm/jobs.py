"""The corpus operators applied to a folder of tables, with a compact result per document.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``, and works on all rows of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.llm import (
    archive,
    packing,
    passages,
    pattern_packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_runs,
    sharding,
    simhash,
    source_divergence,
    token_counts,
    token_files,
)
from tunedata.llm.token_ids import read_tokenizer
from tunedata.sources.tables import read_table, workspace


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, rebuild the records, and say what each is and holds."""
    stored = workspace(spark, "archive")
    archive.write_archive(read_table(spark, folder, "pages"), stored)
    return archive.read_archive(spark, stored).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to",
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence of at most 1,024 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 1,024."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_json())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard (of 24) and slot of every document, with its shard if one were added."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), 24).selectExpr(
        "doc_id", "size", "text_crc32", "'key' AS law", "shard", "slot", "grown_shard"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and describe every document from them."""
    stored = workspace(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_json(), stored)
    return token_files.describe_token_files(spark, stored)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = passages.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def written(spans: str):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])))

    certain_kinds = F.transform("certain", lambda s: s["kind"])
    counts = [
        F.size(F.filter(certain_kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(written("certain"), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    scored = quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def describe_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text: their number, the most repetitive one, and checksums.

    The most repetitive run is that of the greatest length in periods; of equal ones, the first.
    """
    found = repeated_runs.repeated_runs(documents)

    def better(best: Column, run: Column) -> Column:
        return F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best)

    run_type = found.schema["runs"].dataType.elementType
    best = found.withColumn("best", F.reduce("runs", F.lit(None).cast(run_type), better))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source departs from that of the other sources of its language."""
    return source_divergence.source_divergences(read_table(spark, folder, "documents"))


def pack_few_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in as few training sequences of at most 4,096 ids as possible."""
    return pattern_packing.pack_by_patterns(read_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))
