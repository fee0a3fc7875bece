"""Texts that resemble none of a collection, by the character pairs that they share.

Two texts with a similarity of at least ``threshold`` share one of their rarest pairs: if each
text's pairs are sorted by how rare they are, the first ones of both have a pair in common. Only
texts that meet there are compared, and no such text is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.functions.text import PY_WHITESPACE, _col
from tunedata.sources.tables import write_table


def without_case_and_space(text: Column | str) -> Column:
    """``text`` in lower case, without any white space."""
    return F.translate(F.lower(_col(text)), PY_WHITESPACE, "")


def character_pairs(text: Column | str) -> Column:
    """The distinct two-character substrings of ``text``; none for shorter texts."""
    characters, count = F.split(_col(text), ""), F.greatest(F.length(_col(text)) - 1, F.lit(0))
    return F.array_distinct(
        F.zip_with(F.slice(characters, 1, count), F.slice(characters, 2, count), lambda a, b: F.concat(a, b))
    )


def _rarest_first(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``id`` and its ``pairs``, those that the fewest texts of the collection hold first."""
    held = texts.select("id", F.explode(character_pairs("text")).alias("pair")).join(counts, "pair", "left")
    rank = F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), F.col("pair"))
    return held.groupBy("id").agg(F.array_sort(F.collect_list(rank)).alias("ranked")).select(
        "id", F.col("ranked.pair").alias("pairs")
    )


def _leading(texts: DataFrame, name: str, threshold: float) -> DataFrame:
    """The pairs of each text among which a similar text must have one too, with how many follow."""
    size = F.size("pairs")
    first = F.slice("pairs", 1, (size - F.ceil(size * F.lit(threshold)) + 1).cast("int"))
    return texts.select(F.col("id").alias(name), size.alias(f"{name}_size"), F.posexplode(first).alias("at", "pair")).select(
        name, f"{name}_size", "pair", (F.col(f"{name}_size") - F.col("at")).alias(f"{name}_left")
    )


def unlike_all(texts: DataFrame, collection: DataFrame, out_dir: str, threshold: float = 0.5) -> DataFrame:
    """The rows of ``texts`` whose similarity to every text of ``collection`` is below ``threshold``.

    Both hold distinct texts as ``id, text``. The similarity of two texts is the number of pairs
    that they share over the number that either holds. Pairs are kept under ``out_dir``.
    """
    new = texts.join(collection.select("text"), "text", "left_anti").select("id", "text")
    counts = collection.select(F.explode(character_pairs("text")).alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("texts")
    )
    counts = write_table(counts, f"{out_dir}/pair-counts")
    asked = write_table(_rarest_first(new, counts), f"{out_dir}/texts")
    known = write_table(_rarest_first(collection, counts), f"{out_dir}/collection")

    def enough(shared: Column, size: Column, other: Column) -> Column:
        return shared * (1 + threshold) >= (size + other) * threshold

    could_share = F.least("asked_left", "known_left")
    meeting = _leading(asked, "asked", threshold).join(_leading(known, "known", threshold), "pair").filter(
        enough(could_share, F.col("asked_size"), F.col("known_size"))
    ).select("asked", "known").distinct()
    compared = meeting.join(asked.select(F.col("id").alias("asked"), F.col("pairs").alias("a")), "asked").join(
        known.select(F.col("id").alias("known"), F.col("pairs").alias("b")), "known"
    )
    alike = compared.filter(enough(F.size(F.array_intersect("a", "b")), F.size("a"), F.size("b")))
    return new.join(alike.select(F.col("asked").alias("id")), "id", "left_anti")
