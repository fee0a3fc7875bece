"""From raw documents to packed training sequences.

Five stages run one after another; each works on all that the one before kept,
and its result is written to shared storage before the next one starts, so a lost
executor or a restart never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.llm import packing, passages, personal_data, quality_model, simhash
from tunedata.llm.jobs import tokenizer_json
from tunedata.llm.staging import Stage
from tunedata.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts, where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _recount(passages.remove_passages(docs, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _recount(personal_data.redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents, as token ids, in training sequences."""
    return packing.pack_documents(docs, tokenizer_json(), keep_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("personal-data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    stage = Stage(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
