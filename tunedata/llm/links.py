"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.llm.staging import Stage


def components(links: DataFrame, stage: Stage) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    In each round every node points to its smallest neighbour or itself, and the
    links are redrawn between the nodes pointed at; links inside one node vanish.
    The smallest node of a component always stays, so it names the component in
    the end. Nodes at least halve each round on average. Every table of a round is
    written, so joins on a node with very many links can be split.
    """
    links = stage(_distinct(links), "links-0")
    pointers = []
    while not links.isEmpty():
        k = len(pointers)
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b"), F.col("a"))
        )
        to = stage(
            ends.groupBy("node").agg(F.least("node", F.min("other")).alias("to")), f"pointers-{k}"
        )
        pointers.append(to)
        moved = links.join(to.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a").join(
            to.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b"
        )
        links = stage(
            _distinct(moved.select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))), f"links-{k + 1}"
        )
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = pointers[0].withColumnRenamed("to", "component")
    for to in pointers[1:]:
        found = found.join(
            to.select(F.col("node").alias("component"), "to"), "component", "left"
        ).select("node", F.coalesce("to", "component").alias("component"))
    return found


def _distinct(links: DataFrame) -> DataFrame:
    """Links between different nodes, each once with the smaller node first."""
    return links.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
