"""Data tests on the sources: unique keys, references between tables, receipt totals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.sources.quality import CheckFailed, reconcile_receipt_totals

#: The column that names each row of a table.
UNIQUE: dict[str, str] = {
    "user_events": "event_id", "card_adds": "event_id", "card_removals": "event_id", "transactions": "event_id",
    "status_changes": "event_id", "loyalty_cards": "loyalty_card_id", "users": "user_id", "api_calls": "api_id",
    "status_lookup": "code",
}
#: Table and column of each reference, and the table whose unique column it points at.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    *[(t, "user_id", "users") for t in ("user_events", "card_adds", "card_removals", "transactions", "status_changes",
                                        "card_ownership")],
    *[(t, "loyalty_card_id", "loyalty_cards") for t in ("card_adds", "card_removals", "transactions", "status_changes",
                                                        "vouchers", "card_ownership")],
    ("status_changes", "to_status_id", "status_lookup"),
)
TESTED = tuple(dict.fromkeys([*UNIQUE, *[table for table, _, _ in REFERENCES]]))


def _keys(table: str, raw: DataFrame) -> DataFrame:
    """All values of the tested columns of a table, each with the key that it belongs to, from one scan."""
    columns = [(UNIQUE[table], f"{table}.{UNIQUE[table]}")] if table in UNIQUE else []
    columns += [(column, f"{parent}.{UNIQUE[parent]}") for t, column, parent in REFERENCES if t == table]
    used = [F.struct(F.lit(key).alias("key"), F.lit(f"{table}.{column}").alias("column"), F.col(column).cast("long").alias("value"))
            for column, key in columns]
    return raw.select(F.explode(F.array(*used)).alias("k")).select("k.*").where("value IS NOT NULL")


def key_failures(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per tested column (``table.column``) the values that several rows share and the rows whose value the parent lacks.

    The columns that refer to a key, and the key itself, are counted per value in one aggregation over all tables, so
    neither side of a reference is joined and a value of very many rows is one row by then.
    """
    values = reduce(DataFrame.unionByName, [_keys(table, raw[table]) for table in TESTED])
    counts = values.groupBy("key", "value", "column").agg(F.count("*").alias("n"))
    uses = counts.groupBy("key", "value").agg(F.collect_list(F.struct("column", "n")).alias("uses"))
    known = F.exists("uses", lambda u: u["column"] == F.col("key"))
    return (uses.select(known.alias("known"), F.explode("uses").alias("u")).groupBy("u.column")
            .agg(F.count_if(F.col("u.n") > 1).alias("shared"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("u.n"))).alias("lost")))


def source_tests(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per test with its number of failures.

    ``unique`` counts the non-NULL values found in more than one row, ``relationship`` the rows whose non-NULL value is
    missing in the parent table, ``receipt_total`` the transactions that disagree with their receipt lines.  All tests run,
    whatever the others find.
    """
    tests = [("unique", t, c) for t, c in UNIQUE.items()] + [("relationship", t, c) for t, c, _ in REFERENCES]
    named = spark.createDataFrame(tests, "test string, table_name string, column_name string")
    failures = F.when(F.col("test") == "unique", F.col("shared")).otherwise(F.col("lost"))
    column = F.concat_ws(".", "table_name", "column_name")
    found = named.join(key_failures(raw), column == F.col("column"), "left").select(
        "test", "table_name", "column_name", F.coalesce(failures, F.lit(0)).alias("failures"))
    receipts = reconcile_receipt_totals(raw["transactions"].select("transaction_id", "spend_amount"), raw["receipt_lines"]).agg(
        F.lit("receipt_total").alias("test"), F.lit("transactions").alias("table_name"), F.lit("spend_amount").alias("column_name"),
        F.count("*").alias("failures"))
    return found.unionByName(receipts).withColumn("passed", F.col("failures") == 0)


def require_passes(results: DataFrame) -> None:
    """Raise ``CheckFailed`` with every failed test; takes the rows of ``source_tests``, one per test."""
    failed = [f"{r.test} {r.table_name}.{r.column_name}: {r.failures}" for r in results.where("NOT passed").collect()]
    if failed:
        raise CheckFailed("; ".join(failed))


def _tests_sql() -> str:
    unique = [f"SELECT 'unique' AS test, '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM {t} "
              f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures" for t, c in UNIQUE.items()]
    related = [f"SELECT 'relationship', '{t}', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
               f"(SELECT {UNIQUE[p]} FROM {p}))" for t, c, p in REFERENCES]
    receipts = ("SELECT 'receipt_total', 'transactions', 'spend_amount', (SELECT count(*) FROM transactions h FULL JOIN "
                "(SELECT transaction_id, sum(quantity * unit_price) AS total FROM receipt_lines GROUP BY 1) l USING (transaction_id) "
                "WHERE h.event_id IS NULL OR l.transaction_id IS NULL OR h.spend_amount <> l.total)")
    return "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join([*unique, *related, receipts]) + ")"


SOURCE_TESTS_SQL = _tests_sql()
