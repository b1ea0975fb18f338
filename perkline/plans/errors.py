"""Card status errors: how each error status ended and how long it lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.time import BOUNDARY_UNITS, boundary_diff
from perkline.operators.events import lookup
from perkline.operators.bucketed import bucketed_window, time_bucket
from perkline.operators.temporal import point_in_time_join
from perkline.plans.timelines import with_brands

ERROR_COLUMNS = [
    "status_id", "status_description", "status_group", "status_rollup", "user_id", "brand",
    "loyalty_card_id", "loyalty_plan_name", "loyalty_plan_company", "repeated_status", "to_resolved",
    "is_resolved", "is_final_state", "status_start_time", "status_end_time",
    *[f"timediff_{u}" for u in BOUNDARY_UNITS],
]


def card_status_sequence(status_changes: DataFrame, lookup_table: DataFrame, brands: DataFrame) -> DataFrame:
    """Every status change (repeated per brand of its user) with its successor's
    facts, within (plan name, user), cards mixed.

    Ordered by time, then event id, then brand, which is a total order.  The
    status lookup is a fixed code table and is broadcast.  One card can hold a
    large share of all changes, so the window runs per (plan, user, hour) with
    the borders carried by ``bucketed_window``.
    """
    rows = status_changes.select("event_id", "event_date_time", "loyalty_card_id", "loyalty_plan_name",
                                 "to_status_id", "to_status", "user_id")
    rows = with_brands(rows, brands)
    codes = F.broadcast(lookup_table.select(F.col("code").alias("to_status_id"),
                                            F.col("status_type").alias("_type"),
                                            "status_group", "status_rollup"))
    rows = rows.join(codes, "to_status_id", "left")
    return bucketed_window(
        rows, ["loyalty_plan_name", "user_id"], ["event_date_time", "event_id", "brand"],
        time_bucket("event_date_time"),
        lags={"_prev_id": F.col("to_status_id")},
        leads={"_next_type": F.col("_type"), "_next_time": F.col("event_date_time")},
        any_later={"is_resolved": F.col("_type") == "Success"})


def card_errors(status_changes: DataFrame, cards: DataFrame, lookup_table: DataFrame,
                brands: DataFrame) -> DataFrame:
    """One row per Error-type status change (per brand of its user).

    ``repeated_status``: the previous change had the same status id;
    ``to_resolved``: the next change is of type Success; ``is_resolved``: some
    later change is; ``is_final_state``: there is no next change.  Durations
    count unit boundaries crossed until the next change.  Only errors are
    joined to the cards, which give the company.
    """
    seq = card_status_sequence(status_changes, lookup_table, brands)
    errors = lookup(seq.where(F.col("_type") == "Error"), cards, "loyalty_card_id",
                    {"loyalty_plan_company": "loyalty_plan_company"})
    return errors.select(
        F.col("to_status_id").alias("status_id"),
        F.col("to_status").alias("status_description"),
        "status_group", "status_rollup", "user_id", "brand", "loyalty_card_id", "loyalty_plan_name",
        "loyalty_plan_company",
        F.coalesce(F.col("_prev_id") == F.col("to_status_id"), F.lit(False)).alias("repeated_status"),
        F.coalesce(F.col("_next_type") == "Success", F.lit(False)).alias("to_resolved"),
        "is_resolved",
        F.col("_next_time").isNull().alias("is_final_state"),
        F.col("event_date_time").alias("status_start_time"),
        F.col("_next_time").alias("status_end_time"),
        *[boundary_diff(u, "event_date_time", "_next_time").alias(f"timediff_{u}") for u in BOUNDARY_UNITS],
    )


def error_resolution_daily(errors: DataFrame) -> DataFrame:
    """Daily error counts per plan and rollup, with how they ended."""
    return (errors.groupBy(F.to_date("status_start_time").alias("date"), "loyalty_plan_name", "status_rollup")
                  .agg(F.count(F.lit(1)).alias("errors"),
                       F.count_if("to_resolved").alias("resolved_next"),
                       F.count_if("is_resolved").alias("resolved_later"),
                       F.count_if("is_final_state").alias("final"),
                       F.count_if("repeated_status").alias("repeated")))


def status_change_owner(status_changes: DataFrame, ownership: DataFrame) -> DataFrame:
    """Each status change with the user who held the card at that instant."""
    rows = status_changes.select("event_id", "loyalty_card_id", "event_date_time", "to_status_id", "user_id")
    return point_in_time_join(rows, ownership, ["loyalty_card_id"], "event_date_time",
                              {"user_id": "owner_user_id", "channel": "owner_channel"}, how="left")


_CARD_ERRORS_BODY = """
WITH ue AS (SELECT * FROM user_events WHERE event_type IS NOT NULL),
known AS (SELECT DISTINCT user_id FROM ue),
adds AS (SELECT * FROM card_adds WHERE user_id IN (SELECT user_id FROM known)),
brands AS (SELECT DISTINCT user_id, brand FROM (SELECT user_id, brand FROM ue UNION ALL SELECT user_id, brand FROM adds)
           WHERE brand IS NOT NULL AND brand <> ''),
s AS (
  SELECT sc.*, b.brand, c.loyalty_plan_company, l.status_type, l.status_group, l.status_rollup
  FROM status_changes sc
  LEFT JOIN brands b ON sc.user_id = b.user_id
  LEFT JOIN loyalty_cards c ON sc.loyalty_card_id = c.loyalty_card_id
  LEFT JOIN status_lookup l ON l.code = sc.to_status_id
),
w AS (
  SELECT s.*,
    LAG(to_status_id) OVER win AS prev_id,
    LEAD(status_type) OVER win AS next_type,
    LEAD(event_date_time) OVER win AS next_time,
    COALESCE(MAX(CASE WHEN status_type = 'Success' THEN 1 ELSE 0 END)
             OVER (win ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) = 1 AS is_resolved
  FROM s
  WINDOW win AS (PARTITION BY loyalty_plan_name, user_id ORDER BY event_date_time, event_id, brand NULLS FIRST)
),
card_errors AS (
SELECT to_status_id AS status_id, to_status AS status_description, status_group, status_rollup, user_id, brand,
       loyalty_card_id, loyalty_plan_name, loyalty_plan_company,
       COALESCE(prev_id = to_status_id, FALSE) AS repeated_status,
       COALESCE(next_type = 'Success', FALSE) AS to_resolved,
       is_resolved,
       next_time IS NULL AS is_final_state,
       event_date_time AS status_start_time, next_time AS status_end_time,
       CAST(date_diff('day', date_trunc('day', event_date_time), date_trunc('day', next_time)) AS BIGINT) AS timediff_days,
       CAST(date_diff('hour', date_trunc('hour', event_date_time), date_trunc('hour', next_time)) AS BIGINT) AS timediff_hours,
       CAST(date_diff('minute', date_trunc('minute', event_date_time), date_trunc('minute', next_time)) AS BIGINT) AS timediff_mins,
       CAST(date_diff('second', date_trunc('second', event_date_time), date_trunc('second', next_time)) AS BIGINT) AS timediff_seconds,
       CAST(date_diff('millisecond', date_trunc('millisecond', event_date_time), date_trunc('millisecond', next_time)) AS BIGINT) AS timediff_milliseconds
FROM w WHERE status_type = 'Error'
)
"""

CARD_ERRORS_SQL = _CARD_ERRORS_BODY + "SELECT * FROM card_errors"

ERROR_RESOLUTION_DAILY_SQL = _CARD_ERRORS_BODY + """
SELECT CAST(status_start_time AS DATE) AS date, loyalty_plan_name, status_rollup,
       CAST(COUNT(*) AS BIGINT) AS errors,
       CAST(COUNT(*) FILTER (WHERE to_resolved) AS BIGINT) AS resolved_next,
       CAST(COUNT(*) FILTER (WHERE is_resolved) AS BIGINT) AS resolved_later,
       CAST(COUNT(*) FILTER (WHERE is_final_state) AS BIGINT) AS final,
       CAST(COUNT(*) FILTER (WHERE repeated_status) AS BIGINT) AS repeated
FROM card_errors GROUP BY 1, 2, 3
"""

STATUS_CHANGE_OWNER_SQL = """
SELECT s.event_id, s.loyalty_card_id, s.event_date_time, s.to_status_id, s.user_id,
       o.user_id AS owner_user_id, o.channel AS owner_channel
FROM status_changes s LEFT JOIN card_ownership o
  ON s.loyalty_card_id = o.loyalty_card_id AND o.valid_from <= s.event_date_time AND s.event_date_time <= o.valid_to
"""
