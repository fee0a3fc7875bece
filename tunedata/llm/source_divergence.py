"""How the word use of each source departs from that of other sources in its language.

Tasks fold whole documents into one stripe per term: in how many documents the term
occurs, and how often in each source. Stripes are written out whenever a task holds
many, and merged by language and term. The merged stripes then give every divergence:
that of a source from its whole language term by term, and that of two sources from
each other as a sum over all terms.

Shares are whole numbers in billionths, with one added to every count:
``p = 1 + floor(10**9 * (count + 1) / (total + terms))``. The divergence of ``p`` from
``q`` is ``floor((p - q)**2 / q)``. All arithmetic is exact.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage

#: Letters of ASCII, in lower case, and all bytes beyond ASCII make up terms; other bytes part them.
TERM_BYTES = bytes(
    b if b >= 128 else ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 for b in range(256)
)
#: A task writes its stripes out when they hold so many counts.
COUNTS_HELD = 700_000
#: Pairs of sources handled at once when merged stripes are summed.
PAIRS_AT_ONCE = 500_000
GROUP = ["lang", "source"]


def _stripes(documents: DataFrame) -> DataFrame:
    """Stripes of every task: ``lang``, ``term`` and ``counts`` by source; null stands for documents."""
    def written(held: dict[str, dict[str | None, Counter]]) -> Iterator[pa.RecordBatch]:
        for lang, by_source in held.items():
            number = {term: k for k, term in enumerate(by_source[None])}
            terms, names = pa.array(list(number), pa.binary()).cast(pa.string()), pa.array(list(by_source), pa.string())
            owners = [np.fromiter(map(number.__getitem__, c), np.int64, len(c)) for c in by_source.values()]
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            source = np.repeat(np.arange(len(owners)), [len(o) for o in owners])[order]
            n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in by_source.values()])[order]
            edges = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(number)))]
            for at in range(0, len(number), 10_000):
                own = edges[at : at + 10_001]
                entries = pa.StructArray.from_arrays(
                    [names.take(pa.array(source[own[0] : own[-1]])), pa.array(n[own[0] : own[-1]])], ["source", "n"]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(own) - 1)), terms.slice(at, len(own) - 1),
                     pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), entries)],
                    ["lang", "term", "counts"],
                )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: defaultdict(Counter))
        for batch in batches:
            for k, (lang, source, text) in enumerate(zip(*(batch[c] for c in ("lang", "source", "text")))):
                terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
                by_source = held[lang.as_py()]
                by_source[source.as_py()].update(terms)
                by_source[None].update(set(terms))
                if k % 64 == 63 and sum(len(c) for s in held.values() for c in s.values()) > COUNTS_HELD:
                    yield from written(held)
                    held.clear()
        yield from written(held)

    return documents.mapInArrow(fold, "lang string, term string, counts array<struct<source:string,n:long>>")


def merged_stripes(documents: DataFrame, least_documents: int) -> DataFrame:
    """One stripe per kept term: ``lang``, ``term``, ``n`` in all and ``counts`` by source."""
    # Every count is added up on its own, so a term of all tasks never fills a task's memory.
    counts = _stripes(documents).repartition("lang", "term").select("lang", "term", F.inline("counts")).groupBy(
        "lang", "term", "source"
    ).agg(F.sum("n").alias("n"))
    in_source = F.col("source").isNotNull()
    return counts.groupBy("lang", "term").agg(
        F.sum(F.when(~in_source, F.col("n"))).alias("documents"),
        F.sum(F.when(in_source, F.col("n"))).alias("n"),
        F.collect_list(F.when(in_source, F.struct("source", "n"))).alias("counts"),
    ).filter(F.col("documents") >= least_documents).drop("documents")


def _share(count: Column | int, total: Column, terms: Column) -> Column:
    """The share in billionths of a term that occurs ``count`` times."""
    scaled = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)") + 1
    return F.call_function("div", scaled * F.lit(10**9), (total + terms).cast("decimal(20,0)")) + 1


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) DIV ({q})")


def _sources(documents: DataFrame, merged: DataFrame) -> DataFrame:
    """Every language and source that occurs, numbered within the language, with its totals.

    ``total`` and ``lang_total`` count the kept terms of the source and of the language,
    ``terms`` their number, and ``rest`` is the share of a term that the source lacks.
    """
    own = merged.select("lang", F.inline("counts")).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    whole = merged.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    found = documents.select(*GROUP).distinct().join(own, GROUP, "left").join(whole, "lang", "left").na.fill(0)
    total, terms = F.col("total"), F.col("terms")
    return found.withColumn("no", F.row_number().over(Window.partitionBy("lang").orderBy("source"))).withColumn(
        "rest", F.when(terms > 0, _share(0, total, F.greatest(terms, F.lit(1))))
    )


def _both(stripes: DataFrame) -> DataFrame:
    """For pairs of sources, what terms that both have add beyond the sums of ``_single``.

    ``stripes`` has ``lang`` and ``shares`` (``no``, ``p``, ``rest``) for every term.
    """
    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)
            shares = batch["shares"]
            sizes = np.diff(shares.offsets.to_numpy())
            entries = shares.flatten()
            no, p, rest = (entries.field(k).to_numpy() for k in range(3))
            first, low = np.cumsum(sizes) - sizes, 0
            while low < len(sizes):
                rows = max(np.searchsorted(np.cumsum(sizes[low:].astype(np.int64) ** 2), PAIRS_AT_ONCE, "right"), 1)
                own = np.arange(low, min(low + rows, len(sizes)))
                low += rows
                pairs = sizes[own].astype(np.int64) ** 2
                row = np.repeat(own, pairs)
                within = np.arange(len(row)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
                a, b = first[row] + within // sizes[row], first[row] + within % sizes[row]
                apart = a != b
                a, b, row = a[apart], b[apart], row[apart]
                value = (divergence(p[a], p[b]) - divergence(p[a], rest[b])
                         - divergence(rest[a], p[b]) + divergence(rest[a], rest[b]))
                order = np.lexsort((no[b], no[a], lang[row]))
                key = np.stack([lang[row], no[a], no[b]])[:, order]
                edges = np.flatnonzero(np.r_[True, (np.diff(key) != 0).any(0)][: len(order)])
                if len(edges):
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(key[0, edges])), pa.array(key[1, edges]), pa.array(key[2, edges]),
                         pa.array(np.add.reduceat(value[order], edges))],
                        ["lang", "no", "other", "value"],
                    )

    return stripes.mapInArrow(add_up, "lang string, no long, other long, value long")


def _single(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """For pairs of sources, their divergence if no term occurred in both.

    Terms with the same share count together, so this grows with the number of different
    counts and not with the number of terms.
    """
    counted = shares.groupBy("lang", "no", "p", "rest").agg(F.count("*").alias("n"))
    others = sources.select("lang", F.col("no").alias("other"), F.col("rest").alias("other_rest"), "terms")
    none = counted.join(others, "lang").filter("no <> other")
    forth, back = _divergence("p", "other_rest"), _divergence("other_rest", "p")
    lacking, lacking_back = _divergence("rest", "other_rest"), _divergence("other_rest", "rest")
    some = none.select("lang", F.inline(F.array(*(
        F.struct(F.col(a).alias("no"), F.col(b).alias("other"), (F.col("n") * value).alias("value"))
        for a, b, value in (("no", "other", forth - lacking), ("other", "no", back - lacking_back))
    ))))
    every = sources.select("lang", "no", "rest").join(others, "lang").filter("no <> other").select(
        "lang", "no", "other", F.coalesce(F.col("terms") * lacking, F.lit(0)).alias("value")
    )
    return every.union(some)


def source_divergences(documents: DataFrame, *, least_documents: int = 3, top: int = 200,
                       folder: str | None = None) -> DataFrame:
    """Divergences of every source, for ``documents`` (``text``, ``lang``, ``source``; null means ``''``).

    Terms are runs of letters in any script, kept if at least ``least_documents`` documents
    of the language hold them. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: with ``part`` ``pair``, the divergence from each other source of the language,
    summed over all kept terms; with ``term``, the ``top`` terms that the source uses more than
    its language does. Repeated rows count as documents of their own; a source without terms
    still has its pairs, and a lone source has none. Other columns are ignored.
    """
    stage = Stage(documents.sparkSession, "source-divergence", folder)
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    merged = stage(merged_stripes(documents, least_documents), "merged")
    sources = stage(_sources(documents, merged), "sources")
    counts = merged.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts")).join(sources, GROUP)
    shares = stage(
        counts.select("lang", "term", "source", "no", "rest", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                      _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")),
        "shares",
    )
    stripes = shares.groupBy("lang", "term").agg(
        F.collect_list(F.struct(F.col("no").cast("long"), "p", "rest")).alias("shares")
    ).select("lang", "shares")
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = _both(stripes).union(_single(shares, sources)).groupBy("lang", "no", "other").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "no", "source")
    pairs = pairs.join(names, ["lang", "no"]).join(
        names.select("lang", F.col("no").alias("other"), F.col("source").alias("item")), ["lang", "other"]
    ).withColumn("rank", F.row_number().over(by_value))
    terms = shares.filter("p > q").select(*GROUP, F.col("term").alias("item"), _divergence("p", "q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top)
    columns = ["item", F.col("value").cast("long"), F.col("rank").cast("int")]
    return pairs.select(*GROUP, F.lit("pair").alias("part"), *columns).union(
        terms.select(*GROUP, F.lit("term").alias("part"), *columns)
    )
