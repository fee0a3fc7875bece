"""Named Parquet tables, job workspaces and keyed merges.

Jobs read their inputs as ``<folder>/<name>.parquet`` and write results to a
workspace under the folder the cluster names in ``spark.checkpoint.dir``, so
written tables live on shared storage and survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting is required. A local-mode session without it
    (a laptop or a test run) gets a fresh temporary folder, set on the context
    so every later job of the session uses the same one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage "
                "so jobs can write their tables and checkpoints there"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tunedata-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tunedata/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps scan the written files instead of
    recomputing (and, for side-effecting steps, re-running) the plan.
    ``compression`` overrides the session's Parquet codec for this table.
    """
    w = df.write.mode("errorifexists")
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything matches ``path``, which may hold wildcards."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.globStatus(p))


def committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` holding a ``_SUCCESS`` marker, from one glob listing."""
    fs, _ = _hadoop_fs(spark, path)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(s.getPath().getParent().getName() for s in found)


def consume(batch: DataFrame) -> None:
    """Run a streaming batch that is already stored, without keeping its result.

    A restarted stream replays its last batch when the commit was lost; its state
    is only carried on if the batch is read once more.
    """
    batch.write.format("noop").mode("overwrite").save()


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts last by ``order``.

    ``row_number() == 1`` lets Spark cut each group to one row on the map side
    (a partial window group limit) before the shuffle, so a key with many rows
    does not travel whole to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


class KeyedTable:
    """A table kept current by merging batches into it by key.

    Each merge appends the batch as a delta folder ``v=<n>_<id>``; the current
    table combines the latest compacted base with the deltas after it, keeping
    per key the row that sorts last by ``order``. A merge therefore writes only
    its own rows, not the whole table. Every ``compact_every`` deltas the
    current table is written once as a new base ``base=<n>_<id>``, so readers
    never combine more than that many deltas. Folders count only once they
    hold a ``_SUCCESS`` marker, and a merge tagged with a version that already
    exists is skipped, which makes replaying a batch after a restart a no-op.
    Columns listed in ``sums`` are added up across merges instead of replaced
    (for example a per-key attempt count).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        order: list[str],
        sums: list[str] | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order
        self.sums = sums or []
        self.compact_every = compact_every

    @staticmethod
    def _numbered(names: list[str], prefix: str) -> list[tuple[int, str]]:
        return sorted((int(n[len(prefix):].split("_")[0]), n) for n in names if n.startswith(prefix))

    def versions(self) -> list[int]:
        return [v for v, _ in self._numbered(committed_dirs(self.spark, self.path), "v=")]

    def _parts(self, names: list[str] | None = None) -> tuple[str | None, list[str]]:
        """The latest base folder and the delta folders merged after it (one listing)."""
        names = committed_dirs(self.spark, self.path) if names is None else names
        bases = self._numbered(names, "base=")
        base_v, base = bases[-1] if bases else (-1, None)
        deltas = [name for v, name in self._numbered(names, "v=") if v > base_v]
        return base, deltas

    def _combine(self, df: DataFrame) -> DataFrame:
        """One row per key: the columns of the row last by ``order``, ``sums`` added up.

        A single aggregate, combined on the map side, so a key with many rows
        is reduced before the shuffle.
        """
        rest = [c for c in df.columns if c not in self.keys and c not in self.sums]
        winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in self.order]))
        aggs = [winner.alias("_w")] + [
            F.sum(c).cast(df.schema[c].dataType).alias(c) for c in self.sums
        ]
        out = df.groupBy(*self.keys).agg(*aggs)
        return out.select(
            *[F.col(f"_w.{c}").alias(c) if c in rest else F.col(c) for c in df.columns]
        )

    def _read(self, base: str | None, deltas: list[str]) -> DataFrame:
        """All given folders as one scan; Parquet matches their columns by name."""
        folders = ([base] if base else []) + deltas
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in folders])

    def current(self) -> DataFrame | None:
        base, deltas = self._parts()
        if not deltas:
            return None if base is None else self.spark.read.parquet(f"{self.path}/{base}")
        return self._combine(self._read(base, deltas))

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Append ``batch`` as delta ``version`` (next free one when None).

        The delta goes to a fresh folder, so a merge that dies half way leaves
        the table as it was and is simply retried.
        """
        names = committed_dirs(self.spark, self.path)
        have = [v for v, _ in self._numbered(names, "v=")]
        if version is None:
            version = (have[-1] + 1) if have else 0
        if version in have:
            consume(batch)
            return version
        _, deltas = self._parts(names)
        batch.write.mode("errorifexists").parquet(
            f"{self.path}/v={version:09d}_{uuid.uuid4().hex[:8]}"
        )
        if len(deltas) + 1 >= self.compact_every:
            self.compact(version)
        return version

    def compact(self, version: int | None = None) -> None:
        """Write the current table once as a base, so later reads skip the deltas it holds."""
        base, deltas = self._parts()
        if not deltas:
            return
        version = version if version is not None else self.versions()[-1]
        self._combine(self._read(base, deltas)).write.mode("errorifexists").parquet(
            f"{self.path}/base={version:09d}_{uuid.uuid4().hex[:8]}"
        )
