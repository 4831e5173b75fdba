"""A keyed table on plain Parquet with restartable, append-only merges.

A merge reduces its rows to the preferred row per key and writes them, and
only them, as ``<root>/log/version=<n>``; then it appends one progress row
per merged batch to ``<root>/progress``. A version counts only once its
progress rows exist, so a crash between the two steps leaves it invisible,
and the next merge rewrites that version folder. Reading the table keeps,
per key, the preferred row over all committed versions since the latest
compaction. Every ``compact_every`` versions a compaction writes the current
table as one snapshot version, so reads stay bounded.

Preference is the greatest ``order`` (``row_number`` per key), which is
commutative and idempotent: merging a batch twice, or batches in another
order, gives the same table. A merge costs the size of its batch, not the
size of the table.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrank.operators.dedupe import keep_best
from stockrank.sources.sinks import try_read_parquet

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("batch", T.StringType())]
)
SNAPSHOT = "__snapshot__"


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[Column],
        columns: Sequence[str],
        compact_every: int = 32,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = [c for c in columns if c not in self.keys]
        self.compact_every = compact_every

    def _progress(self) -> DataFrame | None:
        return try_read_parquet(self.spark, f"{self.root}/progress")

    def _versions(self) -> tuple[int, int]:
        """(latest committed version, latest snapshot version)."""
        prog = self._progress()
        if prog is None:
            return 0, 0
        row = prog.agg(
            F.max("version").alias("current"),
            F.max(F.when(F.col("batch") == SNAPSHOT, F.col("version"))).alias("base"),
        ).first()
        return int(row["current"] or 0), int(row["base"] or 0)

    def current_version(self) -> int:
        return self._versions()[0]

    def is_merged(self, batch: str) -> bool:
        prog = self._progress()
        return prog is not None and not prog.where(F.col("batch") == batch).isEmpty()

    def merged(self) -> set[str]:
        """The names of all merged batches."""
        prog = self._progress()
        return set() if prog is None else {r.batch for r in prog.where(F.col("batch") != SNAPSHOT).select("batch").distinct().collect()}

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return keep_best(rows.select(*self.keys, *self.columns), self.keys, self.order, self.columns)

    def read(self) -> DataFrame | None:
        current, base = self._versions()
        if current == 0:
            return None
        log = self.spark.read.parquet(f"{self.root}/log").where(
            (F.col("version") >= F.lit(base)) & (F.col("version") <= F.lit(current))
        )
        return self._reduce(log)

    def _commit(self, rows: DataFrame, version: int, batches: Sequence[str]) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/log/version={version}")
        progress = self.spark.createDataFrame([(version, str(b)) for b in batches], PROGRESS_SCHEMA)
        progress.coalesce(1).write.mode("append").parquet(f"{self.root}/progress")

    def merge(self, rows: DataFrame, batches: Sequence[str]) -> int:
        """Merge ``rows`` (the content of ``batches``) as a new committed version."""
        current, base = self._versions()
        version = current + 1
        self._commit(self._reduce(rows), version, batches)
        if version - base >= self.compact_every:
            self.compact()
        return version

    def compact(self) -> int:
        """Write the current table as one snapshot version."""
        snapshot = self.read()
        version = self.current_version() + 1
        if snapshot is not None:
            self._commit(snapshot, version, [SNAPSHOT])
        return version
