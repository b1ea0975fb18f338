"""Watching the sources: rows per day, freshness, abnormal days and changed columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.session import path_exists
from perkline.sources.readers import source_path
from perkline.sources.schemas import SCHEMAS

#: The column that says when a row arrived.
ARRIVALS: dict[str, str] = {
    "user_events": "inserted_date_time", "card_adds": "inserted_date_time", "card_removals": "inserted_date_time",
    "transactions": "inserted_date_time", "status_changes": "inserted_date_time", "vouchers": "created",
    "api_calls": "date_time",
}


def source_monitoring(spark: SparkSession, raw: Mapping[str, DataFrame], start: dt.date, end: dt.date, window: int = 14,
                      threshold: float = 3.0) -> DataFrame:
    """Arrivals per source and day from ``start`` through ``end``, compared with the ``window`` days before.

    A day is an anomaly when its count lies over ``threshold`` sample standard deviations from the mean, or differs from a
    mean that did not vary at all.  Both are taken from exact sums, so counts that are all equal have a deviation of 0.
    """
    on = F.to_date("arrived")
    counts = reduce(DataFrame.unionByName, [
        raw[name].select(F.lit(name).alias("table_name"), F.col(column).alias("arrived")) for name, column in ARRIVALS.items()])
    counts = (counts.where(on.between(F.lit(start), F.lit(end))).groupBy("table_name", on.alias("date"))
              .agg(F.count("*").alias("arrivals")))
    days = spark.createDataFrame([(name,) for name in ARRIVALS], "table_name string").select(
        "table_name", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    daily = days.join(counts, ["table_name", "date"], "left").select(
        "table_name", "date", F.coalesce("arrivals", F.lit(0)).alias("row_count"))

    in_order = Window.partitionBy("table_name").orderBy("date")
    before = in_order.rowsBetween(-window, -1)
    exact = F.col("row_count").cast("decimal(12,0)")
    total, squares = F.sum(exact).over(before), F.sum(exact * exact).over(before)
    full = F.count("*").over(before) == window
    spread = (squares * window - total * total).cast("double") / (window * (window - 1))
    last = F.max(F.when(F.col("row_count") > 0, F.col("date"))).over(in_order)
    daily = daily.select("*", F.datediff("date", last).cast("long").alias("days_since_arrival"),
                         F.when(full, total.cast("double") / window).alias("expected_count"),
                         F.when(full, F.sqrt(spread)).alias("deviation"))
    distance = F.col("row_count") - F.col("expected_count")
    score = F.when(F.col("deviation") > 0, distance / F.col("deviation"))
    unusual = (F.abs(F.round(score, 6)) > threshold) | ((F.col("deviation") == 0) & (distance != 0))
    return daily.select("*", score.alias("z_score"), F.coalesce(unusual, F.lit(False)).alias("is_anomaly"))


def schema_changes(spark: SparkSession, location: str) -> DataFrame:
    """Columns that a source lacks, has in addition, or delivers with another type than declared.

    One row each with ``change`` (``missing``, ``new`` or ``retyped``) and both types.  Of a missing source every column is
    missing.  Only schemas are read.
    """
    rows = []
    for name, declared in SCHEMAS.items():
        path = source_path(location, name)
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema} if path_exists(spark, path) else {}
        wanted = {f.name: f.dataType.simpleString() for f in declared}
        rows += [(name, c, "missing" if c not in found else "new" if c not in wanted else "retyped", wanted.get(c), found.get(c))
                 for c in dict.fromkeys([*wanted, *found]) if wanted.get(c) != found.get(c)]
    return spark.createDataFrame(rows, "table_name string, column_name string, change string, declared string, found string")


SOURCE_MONITORING_SQL = f"""
WITH arrived AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, {column}::DATE AS date FROM {name}" for name, column in ARRIVALS.items())}),
days AS (SELECT table_name, d::DATE AS date FROM (SELECT DISTINCT table_name FROM arrived),
         generate_series(DATE '2022-01-01', DATE '2024-12-15', INTERVAL 1 DAY) s(d)),
daily AS (SELECT table_name, date, count(arrived.date) AS row_count FROM days LEFT JOIN arrived USING (table_name, date) GROUP BY ALL),
measured AS (
  SELECT *, date - max(CASE WHEN row_count > 0 THEN date END) OVER (PARTITION BY table_name ORDER BY date) AS days_since_arrival,
    CASE WHEN count(*) OVER w = 14 THEN avg(row_count) OVER w END AS expected_count,
    CASE WHEN count(*) OVER w = 14 THEN stddev_samp(row_count) OVER w END AS deviation
  FROM daily WINDOW w AS (PARTITION BY table_name ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
scored AS (SELECT *, CASE WHEN deviation > 0 THEN (row_count - expected_count) / deviation END AS z_score FROM measured)
SELECT *, coalesce(abs(round(z_score, 6)) > 3 OR (deviation = 0 AND row_count <> expected_count), false) AS is_anomaly FROM scored
"""
