"""Storing instruction records as a partitioned columnar dataset with a manifest."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.sources.instructions import RECORD_FIELDS, check_layouts, number_records, parse_files
from tunedata.sources.tables import workspace, write_table

# Upper bound on rows per written Parquet file, so one large source file
# becomes several files of bounded size instead of one huge one.
MAX_RECORDS_PER_FILE = 1_000_000


def dataset_size(fields: list[str] = RECORD_FIELDS):
    """UTF-8 bytes of the record fields, a null counting 0."""
    total = F.lit(0).cast("bigint")
    for c in fields:
        total = total + F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint")
    return total


def manifest(records: DataFrame, files: DataFrame | None = None, by: str = "source_file") -> DataFrame:
    """Per source: ``num_examples``, ``dataset_size``, ``download_size``, ``size_in_bytes``, ``features``.

    ``features`` is the record fields with their types, as a JSON object.

    ``files`` supplies ``num_bytes`` per source (the file size on disk); a
    source missing from it gets null sizes.
    """
    m = records.groupBy(by).agg(
        F.count(F.lit(1)).alias("num_examples"), F.sum(dataset_size()).cast("bigint").alias("dataset_size")
    )
    if files is None:
        m = m.withColumn("download_size", F.lit(None).cast("bigint"))
    else:
        sizes = files.select(F.col(by), F.col("num_bytes").cast("bigint").alias("download_size"))
        m = m.join(sizes, by, "left")
    features = {f.name: f.dataType.simpleString() for f in records.schema if f.name in RECORD_FIELDS}
    return m.withColumns({
        "size_in_bytes": F.col("download_size") + F.col("dataset_size"), "features": F.lit(json.dumps(features)),
    })


def write_dataset(
    records: DataFrame, path: str, files: DataFrame | None = None, partition_by: str = "source_file"
) -> DataFrame:
    """Write ``records`` as Parquet partitioned by ``partition_by`` and the manifest beside it.

    Rows are rebalanced by source first: small sources share a task, and one with
    a large share of the rows is split over many, so the number of files follows
    the data. The data goes to ``path/data``, the manifest to ``path/_manifest`` as JSON.
    Returns the manifest, read back.
    """
    (
        records.hint("rebalance", F.col(partition_by)).write.mode("errorifexists")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_by)
        .parquet(f"{path}/data")
    )
    stored = records.sparkSession.read.schema(records.schema).parquet(f"{path}/data")
    m = manifest(stored, files, partition_by)
    m.write.mode("errorifexists").json(f"{path}/_manifest")
    return records.sparkSession.read.schema(m.schema).json(f"{path}/_manifest")


def load_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load all JSON files below the folder ``root`` and describe each of them.

    Nothing but the folder is needed: every file's layout is found from its text. The
    records go to ``out_dir/dataset``, numbered in file order by ``row_id``, and the manifest to
    ``out_dir/manifest``. The manifest is returned, read back, with one row per file:
    ``source_file``, ``layout`` (``'lines'`` or ``'array'``), ``features`` (the record fields
    that have a value in any record), ``num_examples``, ``dataset_size`` (UTF-8 bytes of
    all values), ``download_size`` (bytes on disk) and ``size_in_bytes`` (both).
    Files of zero bytes are left out.

    Raises ``MalformedInstructionFile``, naming the files, when any is valid in neither layout.
    """
    base, out_dir = root.rstrip("/"), out_dir or workspace(spark, "load_folder")
    records, files = parse_files(spark, base, [base], f"{out_dir}/parsed")
    check_layouts(files)
    stored = write_table(number_records(records, files), f"{out_dir}/dataset")
    sums = stored.groupBy("source_file").agg(
        F.sum(dataset_size()).alias("bytes"), *[F.count(c).alias(f"n_{c}") for c in RECORD_FIELDS]
    )
    fields = F.array(*[
        F.when(F.col(f"n_{c}") > 0, F.struct(F.lit(c).alias("name"), F.lit("string").alias("dtype")))
        for c in RECORD_FIELDS
    ])
    size = F.coalesce("bytes", F.lit(0))
    described = files.join(sums, "source_file", "left").select(
        "source_file", "layout", F.array_compact(fields).alias("features"),
        F.coalesce("num_examples", F.lit(0)).alias("num_examples"), size.alias("dataset_size"),
        F.col("file_size").alias("download_size"), (F.col("file_size") + size).alias("size_in_bytes"),
    )
    return write_table(described, f"{out_dir}/manifest")
