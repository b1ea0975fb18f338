"""Right to erasure: remove users who deleted their account, with their cards and receipts, from stored source tables.

Who and what is erased is stored first, in three lists, and emptied last.  Tables are replaced one by one, so after a stop
midway some of the evidence is gone; the next run takes it from the lists and finishes the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.sources.quality import CheckFailed
from perkline.sources.sinks import MissingReport, empty_older_versions, read_mart, write_mart

#: The tables that hold personal rows, and the columns that tell whose they are.
PERSONAL: dict[str, tuple[str, ...]] = {
    "user_events": ("user_id",),
    "card_adds": ("user_id", "loyalty_card_id"),
    "card_removals": ("user_id", "loyalty_card_id"),
    "transactions": ("user_id", "loyalty_card_id"),
    "receipt_lines": ("transaction_id",),
    "status_changes": ("user_id", "loyalty_card_id"),
    "vouchers": ("loyalty_card_id",),
    "loyalty_cards": ("loyalty_card_id",),
    "card_ownership": ("user_id", "loyalty_card_id"),
    "users": ("user_id",),
}
#: The area of the lists, one for each column; they hold rows only while an erasure is under way.
LISTS = "erasure"
RESULT = "table_name string, rows_before long, rows_erased long, rows_left long"


class Erasure:
    """One run over the tables stored in ``area`` of a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str, area: str):
        self.spark, self.warehouse, self.area = spark, warehouse, area

    def table(self, name: str) -> DataFrame:
        return read_mart(self.spark, self.warehouse, self.area, name)

    def listed(self, column: str) -> DataFrame:
        """The values of ``column`` to erase, each once."""
        return read_mart(self.spark, self.warehouse, LISTS, column)

    def marked(self, rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """The rows with a column ``erased``: whether one of ``columns`` holds a listed value.  NULL is never listed."""
        for column in columns:
            rows = rows.join(self.listed(column).withColumn(f"listed_{column}", F.lit(True)), column, "left")
        found = reduce(lambda a, b: a | b, [F.col(f"listed_{column}").isNotNull() for column in columns])
        return rows.withColumn("erased", found).drop(*[f"listed_{column}" for column in columns])

    def _store(self, column: str, evidence: DataFrame) -> None:
        """List the values whose evidence, with that of a run that was stopped, speaks for erasure throughout."""
        try:
            evidence = evidence.unionByName(self.listed(column).withColumn("erased", F.lit(True)))
        except MissingReport:
            pass
        values = evidence.where(F.col(column).isNotNull()).groupBy(column).agg(F.bool_and("erased").alias("erased"))
        write_mart(values.where("erased").select(column), self.warehouse, LISTS, column)

    def list_all(self) -> None:
        """Find the users whose last sign-up or deletion is a deletion, the cards that only they had, and their receipts."""
        last = F.max(F.struct("event_date_time", "event_id", "event_type"))["event_type"]
        accounts = self.table("user_events").where(F.col("event_type").isin("CREATED", "DELETED")).groupBy("user_id").agg(last.alias("last"))
        self._store("user_id", accounts.select("user_id", (F.col("last") == "DELETED").alias("erased")))
        holders = reduce(DataFrame.unionByName, [
            self.table(name).select("user_id", "loyalty_card_id")
            for name, columns in PERSONAL.items() if {"user_id", "loyalty_card_id"} <= set(columns)])
        holders = holders.where("user_id IS NOT NULL AND loyalty_card_id IS NOT NULL").distinct()
        self._store("loyalty_card_id", self.marked(holders, ("user_id",)).select("loyalty_card_id", "erased"))
        bought = self.marked(self.table("transactions"), PERSONAL["transactions"])
        self._store("transaction_id", bought.select("transaction_id", "erased"))

    def erase(self, name: str) -> tuple[str, int, int, int]:
        """Replace a table by its remaining rows, and count.  A table without a listed row is not written again."""
        columns = PERSONAL[name]
        before = self.table(name)
        rows = before.count()
        erased = self.marked(before.select(*columns), columns).where("erased").count()
        if erased:
            left = self.marked(before, columns).where("NOT erased").select(*before.columns)
            write_mart(left, self.warehouse, self.area, name)
        empty_older_versions(self.spark, self.warehouse, self.area, name)
        after = self.table(name)
        if erased and self.marked(after.select(*columns), columns).where("erased").limit(1).count():
            raise CheckFailed(f"{name} still holds rows of erased users")
        left = after.count()
        if left != rows - erased:
            raise CheckFailed(f"{name} has {left} rows, not {rows - erased}")
        return name, rows, erased, left


def erase_users(spark: SparkSession, warehouse: str, area: str) -> DataFrame:
    """Erase all users who deleted their account from the tables ``PERSONAL``, stored in ``area``; rows erased per table.

    A user is erased if their latest CREATED or DELETED event (ties: higher ``event_id``) is DELETED.  A card goes if an erased
    user had it and nobody else did; a card that moved on keeps its other holders' rows.  Receipt lines go with their
    transaction, unless a remaining row has the same ``transaction_id``.  No older version of a table keeps erased rows.  A
    second run erases nothing.  Reports built before hold users until they are refreshed; ``empty_older_versions`` clears
    what their refresh leaves.
    """
    run = Erasure(spark, warehouse, area)
    run.list_all()
    counts = [run.erase(name) for name in PERSONAL]
    for column in ("user_id", "loyalty_card_id", "transaction_id"):
        write_mart(run.listed(column).limit(0), warehouse, LISTS, column)
        empty_older_versions(spark, warehouse, LISTS, column)
    return spark.createDataFrame(counts, RESULT)
