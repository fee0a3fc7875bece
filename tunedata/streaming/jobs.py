"""The streaming jobs: routing, truncation monitoring, rating upserts, file
statistics, incremental encoding and exactly-once chat dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunedata.functions import truncation as TR
from tunedata.functions.chat import chat_request_json
from tunedata.functions.prompts import format_prompt
from tunedata.functions.routing import route_by_input
from tunedata.operators.chat import batch_chat
from tunedata.operators.encoding import ByteTokenizer, causal_examples, pad_value, tokenize
from tunedata.sources.dataset import dataset_size
from tunedata.sources.tables import KeyedTable, committed_dirs, consume, path_exists, write_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``source_dir``, oldest first."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state (seen ids) on local disk instead of executor heap, unless the user chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(key) and "HDFSBacked" in spark.conf.get(key, "HDFSBacked"):
        spark.conf.set(key, ROCKSDB)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


# Routing --------------------------------------------------------------------

def routed_prompts(stream: DataFrame) -> DataFrame:
    """Each prompt once across batches and restarts, with its preset.

    Prompts are routed first, so the state holds ids and presets, never texts.
    Every prompt_id seen is kept, however late a repeat arrives.
    """
    routed = stream.select("prompt_id", route_by_input("text", "preference").alias("preset"), "received_at")
    return routed.dropDuplicates(["prompt_id"])


def start_route_prompts(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    _use_rocksdb(stream.sparkSession)
    w = _writer(routed_prompts(stream), f"{out_dir}/_checkpoints/routed", available_now)
    return w.format("parquet").outputMode("append").option("path", f"{out_dir}/routed").start()


def routed_prompts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/routed")


# Truncation monitor ---------------------------------------------------------

def hourly_truncation(stream: DataFrame) -> DataFrame:
    """Per hour of ``replied_at``: successful replies and the cut-off ones (no watermark: late rows count)."""
    ok = stream.filter((F.col("status_code") == 200) & F.col("body").isNotNull() & F.col("replied_at").isNotNull())
    ok = TR.with_is_truncated(ok.select("replied_at", "body"), "body")
    return ok.groupBy(F.window("replied_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("is_truncated").alias("truncated")
    ).select(F.col("w.start").alias("window_start"), "replies", "truncated")


def _merge_updates(table: KeyedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("_batch", F.lit(batch_id)), version=batch_id)

    return merge


def start_truncation_monitor(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Window counts in update mode, merged into ``out_dir/windows`` after every batch."""
    table = KeyedTable(stream.sparkSession, f"{out_dir}/windows", ["window_start"], ["_batch"])
    w = _writer(hourly_truncation(stream), f"{out_dir}/_checkpoints/windows", available_now)
    return w.outputMode("update").foreachBatch(_merge_updates(table)).start()


def truncation_monitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = KeyedTable(spark, f"{out_dir}/windows", ["window_start"], ["_batch"]).current()
    return cur.drop("_batch")


# Rating upsert --------------------------------------------------------------

RATING_COLS = ["reply_id", "rater", "rating_id", "relevance", "language_quality", "generation_speed", "rated_at"]


def _ratings_table(spark, out_dir) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/current_ratings", ["reply_id", "rater"], ["rated_at", "rating_id"])


def start_rating_upsert(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of ratings into the current-ratings table by (reply_id, rater).

    The merge keeps the latest ``rated_at`` (ties: larger ``rating_id``), so a
    late-arriving older rating never replaces a newer one, and a replayed
    batch is skipped by its batch id.
    """
    table = _ratings_table(stream.sparkSession, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*RATING_COLS), version=batch_id)

    w = _writer(stream.select(*RATING_COLS), f"{out_dir}/_checkpoints/ratings", available_now)
    return w.foreachBatch(merge).start()


def rating_upsert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ratings_table(spark, out_dir).current()


# File statistics ------------------------------------------------------------

def file_statistics(stream: DataFrame) -> DataFrame:
    """Per source file: rows, UTF-8 bytes of the record fields and latest load time."""
    return stream.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("num_examples"),
        F.sum(dataset_size()).cast("bigint").alias("dataset_size"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def start_manifest_refresh(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    table = KeyedTable(stream.sparkSession, f"{out_dir}/files", ["source_file"], ["_batch"])
    w = _writer(file_statistics(stream), f"{out_dir}/_checkpoints/files", available_now)
    return w.outputMode("update").foreachBatch(_merge_updates(table)).start()


def manifest_refresh_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTable(spark, f"{out_dir}/files", ["source_file"], ["_batch"]).current().drop("_batch")


# Incremental encoding -------------------------------------------------------

def encoded_examples(stream: DataFrame, tokenizer=None, max_length: int = 256) -> DataFrame:
    tok = tokenizer if tokenizer is not None else ByteTokenizer()
    p = stream.select("row_id", format_prompt("instruction", "input", "output").alias("prompt"))
    ids = tokenize(p, "prompt", tok, max_ids=max_length, keep_text=False)
    ex = causal_examples(ids, "ids", pad_value(tok), max_length)
    return ex.select("row_id", "input_ids", "attention_mask", "labels")


def start_incremental_encoding(
    stream: DataFrame, out_dir: str, tokenizer=None, max_length: int = 256, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving record's training example once (file sink + checkpoint)."""
    w = _writer(encoded_examples(stream, tokenizer, max_length), f"{out_dir}/_checkpoints/examples", available_now)
    sink = w.format("parquet").outputMode("append").option("compression", "zstd")
    return sink.option("path", f"{out_dir}/examples").start()


def incremental_encoding_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/examples")


# Chat dispatch --------------------------------------------------------------

def start_chat_dispatch(
    stream: DataFrame, out_dir: str, transport_factory, available_now: bool = True
) -> StreamingQuery:
    """Send each new prompt once and record its outcome.

    Repeated deliveries are dropped by keyed state before the send; each
    batch's outcomes go to ``outcomes/batch=<id>``, and a batch whose folder
    is already committed is not sent again when it is replayed on restart.
    Sends are journaled per batch, so a batch replayed after dying half way
    sends only the prompts it had not yet recorded.
    """
    spark = stream.sparkSession
    _use_rocksdb(spark)
    fresh = stream.filter(F.col("text").isNotNull()).dropDuplicates(["prompt_id"])
    req = fresh.select("prompt_id", chat_request_json("model", "text").alias("request"))

    def send(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/outcomes/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            consume(batch)
            return
        journal = f"{out_dir}/journal/batch={batch_id}"
        sent = batch_chat(batch, "request", "prompt_id", transport_factory, journal=journal)
        write_table(sent, target)

    return _writer(req, f"{out_dir}/_checkpoints/dispatch", available_now).foreachBatch(send).start()


def chat_dispatch_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    base = f"{out_dir}/outcomes"
    done = [f"{base}/{d}" for d in committed_dirs(spark, base)]
    if not done:
        return None
    return spark.read.option("basePath", base).parquet(*done).select("prompt_id", "status_code", "body", "error")
