"""Training data preparation over the instruction records.

The flagship job, :func:`prepare_sft_dataset`, caps the corpus to its first
1,000 records, splits them 90/10 with a fixed seed, renders the chat template,
tokenizes, truncates and pads to 256 ids, and writes the train and test
tables. The other jobs expose each step over the whole corpus.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.functions import tokens as T
from tunedata.functions.prompts import format_prompt
from tunedata.functions.text import strip_ws
from tunedata.operators.encoding import ByteTokenizer, causal_examples, encoded_length, pad_value, tokenize
from tunedata.operators.sampling import cap_rows, exact_split
from tunedata.sources.dataset import write_dataset
from tunedata.sources.instructions import RECORD_FIELDS
from tunedata.sources.tables import read_table, workspace, write_table

log = logging.getLogger(__name__)

ROW_CAP = 1000
TEST_SIZE = 0.1
SEED = 42
# Candidate training windows: powers of two from 64 to 65,536 ids.
WINDOW_CANDIDATES = [2**i for i in range(6, 17)]
COVERAGE_TARGET = 0.95
# Codec of the encoded-example tables: their small integer ids compress far
# better, and here write faster, with zstd than with the default snappy.
EXAMPLES_CODEC = "zstd"

INSTRUCTION_COLUMNS = ["row_id", "source_file", *RECORD_FIELDS, "loaded_at"]
INSTRUCTION_SCHEMA = (
    "row_id bigint, source_file string, instruction string, input string, output string, "
    "system string, loaded_at timestamp_ntz"
)


def read_instruction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The instruction table read with its declared schema."""
    return spark.read.schema(INSTRUCTION_SCHEMA).parquet(f"{folder.rstrip('/')}/instruction_rows.parquet")


def _prompts(spark, folder) -> DataFrame:
    rows = read_instruction_rows(spark, folder)
    return rows.select("row_id", "source_file", format_prompt("instruction", "input", "output").alias("prompt"))


def _tokenizer(tokenizer):
    return tokenizer if tokenizer is not None else ByteTokenizer()


def source_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every source file named by the registry or by the rows, with its row count and status."""
    counts = read_table(spark, folder, "instruction_rows").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n")
    )
    reg = read_table(spark, folder, "source_files").select("source_file", F.lit(True).alias("_reg"))
    j = counts.join(reg, "source_file", "full_outer")
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = F.when(registered & (n > 0), "ok").when(registered, "empty").otherwise("unregistered")
    return j.select("source_file", registered.alias("registered"), n.alias("num_rows"), status.alias("status"))


def invalid_instruction_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that would yield a broken prompt to a quarantine table.

    The reason is the first of ``instruction_null``, ``output_null``,
    ``instruction_blank`` and ``output_blank`` that applies; blank means empty
    or whitespace only.
    """
    out_dir = out_dir or workspace(spark, "invalid_instruction_records")
    rows = read_table(spark, folder, "instruction_rows")
    ins, out = F.col("instruction"), F.col("output")
    reason = (
        F.when(ins.isNull(), "instruction_null")
        .when(out.isNull(), "output_null")
        .when(F.length(strip_ws(ins)) == 0, "instruction_blank")
        .when(F.length(strip_ws(out)) == 0, "output_blank")
    )
    flagged = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    q = write_table(flagged, f"{out_dir}/quarantine")
    return q.select("row_id", "source_file", "reason")


def cap_first_rows(spark: SparkSession, folder: str, n: int = ROW_CAP) -> DataFrame:
    """The first ``n`` records in corpus order (ascending row_id), every column unchanged."""
    return cap_rows(read_instruction_rows(spark, folder), n, "row_id")


def split_train_test(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded, exact-size train/test split of every record."""
    rows = read_table(spark, folder, "instruction_rows").select("row_id")
    return exact_split(rows, test_size, seed, "row_id")


def split_counts(spark: SparkSession, folder: str, cap: int = ROW_CAP, test_size: float = TEST_SIZE) -> DataFrame:
    """Total records, records used after the cap, and the train and test sizes."""
    total = read_table(spark, folder, "instruction_rows").agg(F.count(F.lit(1)).alias("total"))
    used = F.least(F.col("total"), F.lit(cap)).cast("bigint")
    test = F.ceil(F.lit(float(test_size)) * used).cast("bigint")
    return total.select("total", used.alias("used"), (used - test).alias("train"), test.alias("test"))


def format_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record rendered into its user/assistant training prompt."""
    return _prompts(spark, folder).select("row_id", "prompt")


def tokenize_prompts(spark: SparkSession, folder: str, tokenizer=None) -> DataFrame:
    """Every rendered prompt encoded once, with the end id appended, untruncated."""
    p = _prompts(spark, folder).select("row_id", "prompt")
    ids = tokenize(p, "prompt", _tokenizer(tokenizer), keep_text=False)
    return ids.select("row_id", "ids", F.size("ids").cast("int").alias("n_ids"))


def truncate_and_pad_ids(spark: SparkSession, folder: str, tokenizer=None, max_length: int = T.MAX_LENGTH) -> DataFrame:
    """Ids cut to ``max_length`` and right-padded, with the attention mask."""
    tok = _tokenizer(tokenizer)
    prompts = _prompts(spark, folder).select("row_id", "prompt")
    ids = tokenize(prompts, "prompt", tok, max_ids=max_length, keep_text=False)
    return ids.select(
        "row_id",
        T.pad_ids("ids", pad_value(tok), max_length).alias("input_ids"),
        T.attention_mask("ids", max_length).alias("attention_mask"),
        F.least(F.size("ids"), F.lit(max_length)).cast("int").alias("n_real"),
    )


def _examples(prompts: DataFrame, tok, max_length: int) -> DataFrame:
    ids = tokenize(prompts, "prompt", tok, max_ids=max_length, keep_text=False)
    return causal_examples(ids, "ids", pad_value(tok), max_length)


def encode_all_examples(
    spark: SparkSession, folder: str, tokenizer=None, max_length: int = T.MAX_LENGTH, out_dir: str | None = None
) -> DataFrame:
    """Write fixed-length causal examples for the whole corpus, without cap or split."""
    out_dir = out_dir or workspace(spark, "encode_all_examples")
    ex = _examples(_prompts(spark, folder).select("row_id", "prompt"), _tokenizer(tokenizer), max_length)
    return write_table(
        ex.select("row_id", "input_ids", "attention_mask", "labels"), f"{out_dir}/examples", compression=EXAMPLES_CODEC
    )


def _lengths(spark, folder, tokenizer) -> DataFrame:
    return encoded_length(_prompts(spark, folder), "prompt", _tokenizer(tokenizer), "n")


def encoded_length_summary(spark: SparkSession, folder: str, tokenizer=None, max_length: int = T.MAX_LENGTH) -> DataFrame:
    """How many encoded prompts are cut, padded or exactly fill the training window."""
    n = F.col("n")
    return _lengths(spark, folder, tokenizer).agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(n > max_length).alias("n_truncated"),
        F.count_if(n < max_length).alias("n_padded"),
        F.count_if(n == max_length).alias("n_exact"),
        F.avg(n).alias("mean_ids"),
        F.max(n).cast("bigint").alias("max_ids"),
    )


def token_length_quantiles(spark: SparkSession, folder: str, tokenizer=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 encoded length per source file, with exact row counts."""
    g = _lengths(spark, folder, tokenizer).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return g.select(
        "source_file", "rows", *[F.col("_q")[i].cast("bigint").alias(c) for i, c in enumerate(["p50", "p90", "p99"])]
    )


def max_length_for_coverage(
    spark: SparkSession, folder: str, tokenizer=None, target: float = COVERAGE_TARGET
) -> DataFrame:
    """The smallest power-of-two window holding at least ``target`` of examples whole."""
    n = F.col("n")
    agg = _lengths(spark, folder, tokenizer).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(n <= L).alias(f"_c{L}") for L in WINDOW_CANDIDATES]
    )
    pick = None
    for L in WINDOW_CANDIDATES:
        share = F.try_divide(F.col(f"_c{L}"), F.col("_rows"))
        hit = F.struct(F.lit(L).alias("max_length"), share.cast("double").alias("coverage"))
        pick = F.when(share >= target, hit) if pick is None else pick.when(share >= target, hit)
    none = F.struct(F.lit(None).cast("int").alias("max_length"), F.lit(None).cast("double").alias("coverage"))
    return agg.select(pick.otherwise(none).alias("_p")).select("_p.max_length", "_p.coverage")


def prepare_sft_dataset(
    spark: SparkSession,
    folder: str,
    tokenizer=None,
    n: int | None = ROW_CAP,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    max_length: int = T.MAX_LENGTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the fine-tuning train and test tables.

    Reads the records with the declared schema, keeps the first ``n`` by
    row_id, splits them into exact-size seeded train and test sides, encodes
    every example once and writes ``examples`` partitioned by ``split`` (so a
    reader of one side scans only its files). Logs the four counts.
    """
    out_dir = out_dir or workspace(spark, "prepare_sft_dataset")
    tok = _tokenizer(tokenizer)
    rows = read_instruction_rows(spark, folder)
    total = rows.count()
    capped = write_table(cap_rows(rows, n, "row_id"), f"{out_dir}/capped")
    split = exact_split(capped, test_size, seed, "row_id")
    prompts = split.select("row_id", "split", format_prompt("instruction", "input", "output").alias("prompt"))
    ex = _examples(prompts, tok, max_length).select("row_id", "split", "input_ids", "attention_mask", "labels")
    out = write_table(ex, f"{out_dir}/examples", partition_by=["split"], compression=EXAMPLES_CODEC)
    sides = {r["split"]: r["c"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    log.info(
        "total=%d used=%d train=%d test=%d", total, sum(sides.values()), sides.get("train", 0), sides.get("test", 0)
    )
    return out.select("row_id", "split", "input_ids", "attention_mask", "labels")


def store_dataset_with_manifest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store every record partitioned by source file and return the per-file manifest."""
    out_dir = out_dir or workspace(spark, "store_dataset_with_manifest")
    rows = read_instruction_rows(spark, folder)
    files = read_table(spark, folder, "source_files")
    m = write_dataset(rows, out_dir, files)
    return m.select("source_file", "num_examples", "dataset_size", "download_size", "size_in_bytes")
