"""Stored tables that grow or change batch by batch while readers use them.

A batch writes only its own rows, into a folder of its own.  Every ``fold_every`` batches the rows are folded into the base,
a stored report that is exchanged in one step.  Reading takes the base and the batches since, so neither a batch nor a
reader meets more folders as the table grows older.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.session import folder_names, path_exists, remove_folder
from perkline.sources.sinks import MissingReport, read_mart, write_mart

FOLD_EVERY = 50


class BatchLog:
    """All rows of all batches, sorted by the columns ``order`` within their files, so that filters on them skip most."""

    def __init__(self, spark: SparkSession, path: str, order: list[str], fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.order, self.fold_every = spark, path.rstrip("/"), order, fold_every
        #: Batches that this object has written; it removes no others.
        self._written: set[int] = set()

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch.  Repeating it changes nothing."""
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).sortWithinPartitions(*self.order)
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.add(batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold(batch_id)

    def fold(self, batch_id: int) -> None:
        """Take all batches through ``batch_id`` into the base.  Their folders stay until the next time, for running queries."""
        before = self._folded()
        rows = self.read().withColumn("folded", F.lit(batch_id).cast("long"))
        write_mart(rows.repartitionByRange(*self.order).sortWithinPartitions(*self.order), self.path, "base", "rows")
        for old in sorted(b for b in self._written if b <= before):
            remove_folder(self.spark, self._folder(old))
            self._written.discard(old)

    def read(self) -> DataFrame:
        """The table's current rows."""
        folded = self._folded()
        names = folder_names(self.spark, f"{self.path}/batches")
        recent = [self._folder(b) for b in sorted(int(n) for n in names)
                  if b > folded and path_exists(self.spark, f"{self._folder(b)}/_SUCCESS")]
        base = read_mart(self.spark, self.path, "base", "rows").drop("folded") if folded >= 0 else None
        if not recent:
            if base is None:
                raise MissingReport(f"nothing stored at {self.path}")
            return base
        changed = self._latest(self.spark.read.parquet(*recent)).drop("batch_id")
        return changed if base is None else self._kept(base, changed).unionByName(changed)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """What counts of the batches since the last fold."""
        return rows

    def _kept(self, base: DataFrame, changed: DataFrame) -> DataFrame:
        """What counts of the base."""
        return base

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batches/{batch_id}"

    def _folded(self) -> int:
        """The last batch in the base; -1 if there is none."""
        try:
            last = read_mart(self.spark, self.path, "base", "rows").agg(F.max("folded")).first()[0]
        except MissingReport:
            return -1
        return -1 if last is None else last


class KeyedTable(BatchLog):
    """A log in which all rows with one value of the keys ``order`` come from the last batch that had any."""

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("batch_id").over(Window.partitionBy(*self.order))
        return rows.withColumn("newest", newest).where("batch_id = newest").drop("newest")

    def _kept(self, base: DataFrame, changed: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in self.order])
        return base.alias("b").join(changed.select(*self.order).distinct().alias("c"), same, "left_anti")
