"""Instruction records: the declared schema and the JSON file reader.

Files hold JSON objects, either one to a line (JSON Lines) or in one array. Both
layouts are read the same way and split across tasks, however large a file is: the
text is cut after every closing brace, and a cut ends a record if it lies in no
string and closes the outermost brace. Three running counts tell: the quotes, the
open braces and the records so far. They are kept beside the text, which they never
move, and small sums per file split carry them from one split to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunedata.sources.tables import workspace, write_table

RECORD_FIELDS = ["instruction", "input", "output", "system"]
RECORD_SCHEMA = StructType([StructField(c, StringType(), True) for c in RECORD_FIELDS])
SPLIT = ["_path", "_block"]
PLACE = [*SPLIT, "_seq"]


class MalformedInstructionFile(ValueError):
    """Raised when an instruction file is not valid JSON of its layout."""


def _source_file(spark: SparkSession, root: str) -> Column:
    """The path below ``root`` of the file that ``_path`` names as an encoded URI."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = str(fs.makeQualified(p).toUri().getPath()).rstrip("/")
    # Decoding would turn a plus sign into a space.
    encoded = F.replace(F.regexp_replace("_path", "^[^/]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B"))
    path = F.url_decode(encoded)
    return F.substring(path, len(base) + 2, F.length(path))


def _strict_json(text: str, kind: str) -> tuple[Column, Column]:
    """The value of JSON ``text`` as ``kind``, and whether the text is that value and nothing else.

    Spark's parser stops after the first value. Inside an object that goes on after
    the text, whatever else stands there makes the object invalid or adds a key.
    """
    wrapped = F.concat(F.lit('{"v":'), F.col(text), F.lit(',"end":0}'))
    parsed = F.from_json(wrapped, f"v {kind}, end int", {"allowSingleQuotes": "false"})
    whole = parsed["v"].isNotNull() & parsed["end"].isNotNull() & (F.size(F.json_object_keys(wrapped)) == 2)
    return parsed["v"], F.coalesce(whole, F.lit(False))


def _without_space(text: Column) -> Column:
    return F.translate(text, " \t\r\n", "")


def _count(text: Column, character: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))).cast("long")


def _pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The text between closing braces, each piece with its place and what it holds.

    Whether a piece starts inside a string is not known yet, so ``outer`` tells what holds if
    it doesn't and ``inner`` what holds if it does: ``opened`` braces outside strings, and
    whether a string is ``broken`` by a line break, which JSON forbids.
    """
    unescaped = F.regexp_replace("value", r"(?s)\\.", "")
    lines = _count(unescaped, "\n")

    def read(text: Column) -> Column:
        outside = F.regexp_replace(text, '"[^"]*("|$)', "")
        return F.struct(_count(outside, "{").alias("opened"), (_count(outside, "\n") < lines).alias("broken"))

    return spark.read.text(paths, lineSep="}", recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + 1).cast("long").alias("size"), _count(unescaped, '"').alias("quotes"),
        read(unescaped).alias("outer"), read(F.regexp_replace(unescaped, '^[^"]*("|$)', "")).alias("inner"),
    )


def _running(pieces: DataFrame, amount: str, name: str) -> DataFrame:
    """``pieces`` with ``name``: the sum of ``amount`` from the start of the file to the end of each piece."""
    so_far = Window.partitionBy(*SPLIT).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy(*SPLIT).agg(F.sum(amount).alias("_own")).select(
        *SPLIT, F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before")
    )
    return pieces.withColumn(name, F.sum(amount).over(so_far)).join(before, SPLIT).withColumn(
        name, F.col(name) + F.col("_before")
    ).drop("_before")


def _numbered(marks: DataFrame, out_dir: str) -> DataFrame:
    """The record that each piece belongs to, whether it is all of it, and whether a string in it is broken."""
    quoted = write_table(_running(marks, "quotes", "quotes_so_far"), f"{out_dir}/quotes")
    outside = F.col("quotes_so_far") % 2 == 0
    held = F.when((F.col("quotes_so_far") - F.col("quotes")) % 2 == 0, F.col("outer")).otherwise(F.col("inner"))
    opened = quoted.select(
        *PLACE, "size", outside.alias("outside"), held["broken"].alias("broken"),
        (held["opened"] - outside.cast("long")).alias("opened"),
    )
    nested = write_table(_running(opened, "opened", "depth"), f"{out_dir}/depths")
    ends = F.col("outside") & (F.col("depth") <= 0)
    starts = F.col("depth") - F.col("opened") <= 0
    ended = nested.select(*PLACE, "size", "broken", ends.cast("long").alias("ends"), (ends & starts).alias("whole"))
    return write_table(
        _running(ended, "ends", "record").withColumn("record", F.col("record") - F.col("ends")), f"{out_dir}/numbers"
    )


def _records(pieces: DataFrame) -> DataFrame:
    """The text of every record, with its number in the file and what stands before it."""
    joined = pieces.filter(~F.col("whole")).groupBy("_path", "record").agg(
        F.array_sort(F.collect_list(F.struct("_block", "_seq", "value"))).alias("parts")
    )
    return pieces.filter("whole").select("_path", "record", "value").unionByName(
        joined.select("_path", "record", F.array_join(F.col("parts.value"), "}").alias("value"))
    ).select(
        "_path", "record", F.substring_index("value", "{", 1).alias("lead"), F.concat("value", F.lit("}")).alias("text")
    ).select("_path", "record", "lead", F.expr("substring(text, length(lead) + 1)").alias("text"))


def parse_files(spark: SparkSession, root: str, paths: list[str], out_dir: str, *,
                max_record_bytes: int = 64 * 2**20) -> tuple[DataFrame, DataFrame]:
    """The records and the files under ``paths``, as two tables written to ``out_dir``.

    Records have ``source_file``, ``record`` (from 0 in each file) and the record fields.
    Files have ``source_file``, ``file_size``, ``num_examples`` and ``layout``: ``'lines'``,
    ``'array'``, or null for a file that is valid in neither. A file with a stray quote or a
    missing brace would make one endless record; it is found by the counts alone, its text is
    never put together, and its layout is null. So is that of a file with a record beyond
    ``max_record_bytes``.
    """
    pieces = write_table(_pieces(spark, paths), f"{out_dir}/pieces", compression="zstd")
    numbers = _numbered(pieces.drop("value", "file_size"), out_dir)
    ends = write_table(
        pieces.groupBy("_path").agg(
            F.max(F.struct("_block", "_seq")).alias("last"), F.sum("size").alias("read"), F.max("file_size").alias("file_size")
        ), f"{out_dir}/ends",
    )
    # Every piece but the text after a file's last brace was followed by a brace.
    is_rest = (F.struct("_block", "_seq") == F.col("last")) & (F.col("read") == F.col("file_size") + 1)
    numbers = numbers.join(ends, "_path").withColumn("is_rest", is_rest)
    endless = numbers.filter(~F.col("is_rest")).groupBy("_path", "record").agg(
        F.sum("size").alias("size"), F.max("broken").alias("broken")
    ).filter(F.col("broken") | (F.col("size") > max_record_bytes))
    broken = write_table(endless.select("_path").distinct(), f"{out_dir}/broken")
    usable = numbers.join(broken, "_path", "left_anti").select(*PLACE, "record", "whole", "is_rest")
    placed = pieces.select(*PLACE, "value").join(usable, PLACE)

    value, valid = _strict_json("text", RECORD_SCHEMA.simpleString())
    mark, first = _without_space(F.col("lead")), F.col("record") == 0
    in_array = mark == F.when(first, "[").otherwise(",")
    on_line = (mark == "") & ~F.contains("text", F.lit("\n")) & (first | F.contains("lead", F.lit("\n")))
    parsed = _records(placed.filter(~F.col("is_rest"))).select(
        "_path", "record", value.alias("_r"), (valid & in_array).alias("_in_array"), (valid & on_line).alias("_on_line")
    )
    name = _source_file(spark, root)
    records = write_table(
        parsed.select(
            name.alias("source_file"), F.col("record").cast("long").alias("record"),
            *[F.col("_r")[c].alias(c) for c in RECORD_FIELDS], "_in_array", "_on_line",
        ),
        f"{out_dir}/records",
    )
    counts = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_in_array").alias("n_array"), F.count_if("_on_line").alias("n_lines")
    )
    rests = placed.filter("is_rest").select(name.alias("source_file"), _without_space(F.col("value")).alias("rest"))
    sizes = ends.join(broken, "_path", "left_anti").select(name.alias("source_file"), "read")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("file_size")
    ).select(name.alias("source_file"), "file_size")
    found = listed.join(counts, "source_file", "left").join(rests, "source_file", "left").join(
        sizes, "source_file", "left"
    ).fillna({"n": 0, "n_array": 0, "n_lines": 0, "rest": "", "read": -1})
    # A file without any text, or one that is broken, has nothing read.
    whole = (F.col("read") - F.col("file_size")).isin(0, 1)
    layout = F.when(
        whole & (F.col("n") == F.col("n_array")) & (F.col("rest") == F.when(F.col("n") == 0, "[]").otherwise("]")), "array"
    ).when(whole & (F.col("n") == F.col("n_lines")) & (F.col("rest") == ""), "lines")
    files = write_table(
        found.select("source_file", "file_size", F.col("n").alias("num_examples"), layout.alias("layout")),
        f"{out_dir}/files",
    )
    return records.select("source_file", "record", *RECORD_FIELDS), files


def number_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """``records`` with ``row_id``, dense from 0 over files in path order, and ``file_size``.

    Only the table of files is put in order, never the records.
    """
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        "source_file", "file_size", F.coalesce(F.sum("num_examples").over(earlier), F.lit(0)).alias("_start")
    )
    return records.join(starts, "source_file").select(
        (F.col("_start") + F.col("record")).alias("row_id"), "source_file", "file_size", *RECORD_FIELDS
    )


def check_layouts(files: DataFrame, layouts: dict[str, str] | None = None) -> None:
    """Raise :class:`MalformedInstructionFile` naming the files without a valid, or the declared, layout."""
    wrong = F.col("layout").isNull()
    if layouts:
        declared = files.sparkSession.createDataFrame(list(layouts.items()), "source_file string, declared string")
        files = files.join(declared, "source_file")
        wrong = wrong | (F.col("layout") != F.col("declared"))
    bad = [r["source_file"] for r in files.filter(wrong).select("source_file").orderBy("source_file").collect()]
    if bad:
        raise MalformedInstructionFile("malformed instruction file(s): " + ", ".join(bad))


def read_instructions(
    spark: SparkSession, root: str, layouts: dict[str, str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Read the instruction files under the folder ``root`` into a table numbered in file order.

    By default all files are read, each in the layout it is found to have. ``layouts``
    names the files to read instead, by path relative to ``root``, and the layout each must
    have: ``'lines'`` (JSON Lines) or ``'array'`` (one JSON array). The result has ``row_id``
    (dense from 0 over files ordered by relative path, then position in the
    file), ``source_file``, ``file_size`` and the four record fields; a missing
    key reads as null. The schema is declared, never inferred.

    Raises :class:`MalformedInstructionFile`, naming the files, when any file
    is not valid JSON of its layout; nothing is returned in that case. The parsed
    rows are kept under ``out_dir`` (a fresh workspace by default).
    """
    base = root.rstrip("/")
    paths = [base] if layouts is None else [f"{base}/{p}" for p in sorted(layouts)]
    if not paths:
        raise ValueError("no instruction files given")
    records, files = parse_files(spark, base, paths, out_dir or workspace(spark, "read_instructions"))
    check_layouts(files, layouts)
    return number_records(records, files)
