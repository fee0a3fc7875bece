"""Quality rules whose cut-offs follow each language and source.

Every document gets a few counts. The spread of each count's share is kept in a
quantile sketch per language and source; sketches merge, so a small source
borrows the sketch of its whole language. A document is dropped when a share lies
far beyond the middle four fifths of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SKETCH_K = 4096
#: Groups with fewer documents use the sketch of their language.
SMALL_GROUP = 200
#: A share may lie beyond the middle four fifths of its group by so many times their distance from the median.
OUTER, WIDTH = 0.1, 10
#: What is compared per word, and how far from the median it may lie where most of a group is alike.
#: Repeated words have a fixed limit of their own.
SHARES = {"word_chars": 4.0, "n_symbols": 0.15, "n_dup_lines": 0.1}


def repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more, first ones included."""
    if len(words) <= WINDOW:
        return 0
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    windows, width = codes, len(number)
    for k in range(1, WINDOW):
        if width > 2**62 // len(number):  # renumber before the product leaves 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
            width = len(codes)
        windows = windows[: len(codes) - k] * len(number) + codes[k:]
        width *= len(number)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    found = order[np.r_[same, False] | np.r_[False, same]]
    edge = np.zeros(len(words) + 1, np.int64)
    edge[found] += 1
    np.subtract.at(edge, found + WINDOW, 1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a text; words are runs between ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeat_words(words),
    )


def _measure(documents: DataFrame) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in documents.schema}
    own = ["doc_id", "lang", "source"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts = np.array([text_counts(t.as_py()) for t in rows["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in own), *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], own + COUNTS
            )

    return documents.select(*own, "text").mapInArrow(
        measure, ", ".join([*(f"{c} {types[c]}" for c in own), *(f"{c} long" for c in COUNTS)])
    )


def _share(count: str) -> Column:
    return F.col(count) / F.greatest("n_words", F.lit(1))


def group_limits(measured: DataFrame) -> DataFrame:
    """The accepted range of every share per ``lang`` and ``source``."""
    own = measured.filter("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(_share(c), SKETCH_K).alias(c) for c in SHARES),
    )
    whole = own.groupBy("lang").agg(
        *(F.kll_merge_agg_double(c, SKETCH_K).alias(f"{c}_lang") for c in SHARES)
    ).withColumnRenamed("lang", "_lang")
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("_lang")))
    limits = []
    for c, alike in SHARES.items():
        sketch = F.when(F.col("n") < SMALL_GROUP, F.col(f"{c}_lang")).otherwise(F.col(c))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (OUTER, 0.5, 1 - OUTER))
        below, above = (F.when(d > 0, WIDTH * d).otherwise(alike) for d in (middle - low, high - middle))
        limits += [(low - below).alias(f"{c}_low"), (high + above).alias(f"{c}_high")]
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def apply_quality_rules(documents: DataFrame, *, folder: str | None = None) -> DataFrame:
    """The counts and the verdict for every document (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed``: fewer than 10 words, or more than a fifth of them in repeated
    windows. ``kept``: not ``base_failed`` and within the limits of its group. A null
    text has no words; a null language or source is a group of its own; repeated
    rows each get a result. Other columns are ignored.
    """
    stage = Stage(documents.sparkSession, "quality-rules", folder)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stage(_measure(documents).withColumn("base_failed", failed), "measured")
    limits = stage(group_limits(measured), "limits")
    inside = F.lit(True)
    for c in SHARES:
        inside = inside & _share(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    return measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    ).select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
