"""A content-addressed web archive: each payload stored once, exact headers kept beside it.

An archive folder holds two Parquet tables:

* ``payloads`` - one row per distinct payload, named by its SHA-256 and length,
  with the largest record id that carries it;
* ``records``  - one row per record: its id, the exact WARC header block, and the
  name of its payload.

A record whose payload is at least ``revisit_bytes`` long and belongs to a later
id is stored as a ``revisit`` of that one; every other record is a ``response``.
Joining the two tables gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage

ID_PREFIX = "urn:page:"
KEY = ["content_sha256", "content_bytes"]


def _header(record_type: Column, page_id: Column, refers_to: Column, url: Column, sha1: Column,
            length: Column, date: str) -> Column:
    """The header block of one WARC 1.1 record, up to and including its blank line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def uri(value: Column) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    is_revisit = record_type == "revisit"
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", record_type),
        line("WARC-Record-ID", uri(page_id)),
        line("WARC-Date", F.lit(date)),
        # A line break inside a URL would end the header early.
        F.when(url.isNotNull(), line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]", " "))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.when(is_revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", uri(refers_to)),
        )).otherwise(""),
        line("Content-Length", F.when(is_revisit, 0).otherwise(length).cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, folder: str, *, revisit_bytes: int = 1000,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as an archive in the new folder ``folder``.

    Nulls: a null html is an empty payload; a null page id never becomes a
    revisit; a null url has no header line. Repeated rows each keep their record.
    Other columns are ignored.
    """
    stage = Stage(pages.sparkSession, "archive", folder)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload",
        F.sha2("payload", 256).alias(KEY[0]), F.octet_length("payload").cast("long").alias(KEY[1]),
    )
    # Equal payloads are merged before the shuffle, so a payload that many pages
    # share travels once per task.
    payloads = stage(
        named.groupBy(*KEY).agg(
            F.first("payload").alias("payload"), F.max("page_id").alias("response_id")
        ),
        "payloads",
    )
    records = named.withColumn("sha1", F.sha1("payload")).drop("payload").join(
        payloads.select(*KEY, "response_id"), KEY
    )
    is_revisit = (F.col(KEY[1]) >= revisit_bytes) & (F.col("page_id") < F.col("response_id"))
    kind = F.when(is_revisit, "revisit").otherwise("response")
    stage(
        records.select(
            "page_id",
            _header(kind, F.col("page_id"), F.col("response_id"), F.col("url"), F.col("sha1"),
                    F.col(KEY[1]), date).alias("header"),
            *KEY,
        ),
        "records",
    )


def verified_payloads(archive: DataFrame) -> DataFrame:
    """The ``payloads`` table with the SHA-1 of each payload; bytes that don't match their name fail the job."""
    intact = (F.sha2("payload", 256) == F.col(KEY[0])) & (F.octet_length("payload") == F.col(KEY[1]))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col(KEY[0]))).cast("binary")
    return archive.select(*KEY, F.when(intact, F.col("payload")).otherwise(damaged).alias("payload")).withColumn(
        "payload_sha1", F.sha1("payload")
    )


def header_value(header: Column, name: str) -> Column:
    """The value of one header line, null where the record has none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark, folder: str, *, with_payload: bool = True) -> DataFrame:
    """The records of an archive: id, header, payload facts and, if asked for, the bytes.

    ``record`` holds the original WARC record, header and payload; a revisit has
    an empty block in it, while ``payload`` is always whole. Without the bytes the
    join moves only names and digests; every payload is still read and verified.
    """
    payloads = verified_payloads(spark.read.parquet(f"{folder}/payloads"))
    if not with_payload:
        payloads = payloads.drop("payload")
    found = spark.read.parquet(f"{folder}/records").join(payloads, KEY)
    refers_to = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{ID_PREFIX}(-?[0-9]+)>", 1)
    found = found.withColumns({
        "record_type": header_value(F.col("header"), "WARC-Type"),
        "refers_to": F.when(refers_to != "", refers_to).cast("long"),
    })
    if with_payload:
        block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
        found = found.withColumn(
            "record", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n"))
        )
    return found
