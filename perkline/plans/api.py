"""API call reports: response-time histogram and latency quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.operators.intervals import bounded_calendar

CALL_COLUMNS = ["api_id", "date_time", "method", "path", "channel", "response_time"]


def api_response_histogram(api_calls: DataFrame, calendar: DataFrame, api_channel: str,
                           as_of: dt.date) -> DataFrame:
    """Partner API calls per day and exact response time.

    A call's date is kept when it is a calendar day on or before ``as_of``;
    other calls (later, or outside the calendar) share a NULL date.  Calls
    with any NULL column form their group but add 0 to the count.
    """
    calls = api_calls.where(F.col("channel") == api_channel)
    days = bounded_calendar(calendar, as_of).withColumn("_allowed", F.lit(True))
    complete = F.lit(True)
    for c in CALL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = (calls.select(F.to_date("date_time").alias("date"), "response_time", complete.alias("_complete"))
                 .join(days, "date", "left")
                 .withColumn("date", F.when(F.col("_allowed"), F.col("date"))))
    return (rows.groupBy("date", "response_time")
                .agg(F.count_if("_complete").alias("total_call_count")))


def api_latency_quantiles(api_calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile response times per channel and method.

    Each group keeps a fixed-size quantile summary (Greenwald-Khanna) merged
    across tasks; with the default accuracy the rank error is at most
    calls / 10000.  Returned values are observed response times.
    """
    rows = api_calls.where(F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy(F.to_date("date_time").alias("date"), "channel", "method")
                .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
                .select("date", "channel", "method", "calls", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


API_RESPONSE_HISTOGRAM_SQL = """
WITH calls AS (SELECT * FROM api_calls WHERE channel = 'MRD'),
days AS (SELECT date FROM calendar WHERE date >= (SELECT MIN(CAST(date_time AS DATE)) FROM calls)
         AND date <= DATE '2024-12-15')
SELECT d.date, c.response_time,
       CAST(COUNT(*) FILTER (WHERE c.api_id IS NOT NULL AND c.date_time IS NOT NULL AND c.method IS NOT NULL
                           AND c.path IS NOT NULL AND c.channel IS NOT NULL AND c.response_time IS NOT NULL)
            AS BIGINT) AS total_call_count
FROM calls c LEFT JOIN days d ON d.date = CAST(c.date_time AS DATE)
GROUP BY 1, 2
"""
