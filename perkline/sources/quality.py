"""Data checks on the raw sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.sources.schemas import SOURCE_NAMES


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, distinct rows (NULLs equal), exact repeats and NULL first column.

    Rows are grouped on all columns once (partial aggregation before the
    shuffle), so each distinct row is counted with its copies in one pass.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_copies"))), F.lit(0)).cast("long")
         .alias("null_first_column"),
    )


def validate_sources(raw: dict[str, DataFrame], names: Sequence[str] = SOURCE_NAMES) -> DataFrame:
    """Profile every source table before any report is built."""
    out = None
    for name in names:
        p = table_profile(raw[name], name)
        out = p if out is None else out.unionByName(p)
    return out


def reconcile_totals(headers: DataFrame, lines: DataFrame, key: str, total: str, amount: Column) -> DataFrame:
    """Keys whose header total differs from the sum of their line amounts, or
    that exist only as a header or only as lines.

    Lines with a NULL amount are ignored; a key whose amounts are all NULL,
    or a header with a NULL total, passes.  A repeated header fails once per
    copy.  The check passes when no row is returned.
    """
    line_totals = (lines.groupBy(F.col(key).alias("_lkey"))
                        .agg(F.sum(amount).alias("_line_total")))
    h = headers.select(F.col(key).alias("_hkey"), F.col(total).alias("_total"), F.lit(True).alias("_h"))
    j = h.join(line_totals, F.col("_hkey") == F.col("_lkey"), "full_outer")
    failing = (F.col("_h").isNull() | F.col("_lkey").isNull()
               | (F.col("_total") != F.col("_line_total")))
    return j.where(failing).select(F.coalesce("_hkey", "_lkey").alias(key))


def reconcile_receipt_totals(transactions: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Transactions whose spend differs from their basket lines, or that exist
    on one side only."""
    return reconcile_totals(transactions, receipt_lines, "transaction_id", "spend_amount",
                            F.col("quantity") * F.col("unit_price"))


class CheckFailed(AssertionError):
    """A data check returned rows."""


def assert_passes(check: DataFrame, name: str) -> None:
    """Raise ``CheckFailed`` when a check returns any row (reads at most one row)."""
    if not check.isEmpty():
        raise CheckFailed(f"data check {name} failed")


def _profile_sql(name: str, cols: Sequence[str]) -> str:
    collist = ", ".join(cols)
    return (f"SELECT '{name}' AS table_name, CAST(SUM(c) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows, "
            f"CAST(SUM(c - 1) AS BIGINT) AS repeated_rows, "
            f"CAST(COALESCE(SUM(CASE WHEN {cols[0]} IS NULL THEN c END), 0) AS BIGINT) AS null_first_column "
            f"FROM (SELECT {collist}, COUNT(*) AS c FROM {name} GROUP BY ALL)")


def _validate_sql() -> str:
    from perkline.sources.schemas import SCHEMAS
    return "\nUNION ALL\n".join(_profile_sql(n, SCHEMAS[n].fieldNames()) for n in SOURCE_NAMES)


VALIDATE_SOURCES_SQL = _validate_sql()

RECONCILE_RECEIPT_TOTALS_SQL = """
WITH lt AS (SELECT transaction_id, SUM(quantity * unit_price) AS line_total FROM receipt_lines GROUP BY 1)
SELECT COALESCE(h.transaction_id, lt.transaction_id) AS transaction_id
FROM transactions h FULL OUTER JOIN lt ON h.transaction_id = lt.transaction_id
WHERE h.transaction_id IS NULL OR lt.transaction_id IS NULL OR h.spend_amount <> lt.line_total
"""

UNKNOWN_USER_ROWS_SQL = """
WITH known AS (SELECT DISTINCT user_id FROM user_events WHERE event_type IS NOT NULL AND user_id IS NOT NULL)
SELECT 'card_adds' AS source, event_id, user_id, event_date_time FROM card_adds
  WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
UNION ALL
SELECT 'card_removals', event_id, user_id, event_date_time FROM card_removals
  WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
UNION ALL
SELECT 'transactions', event_id, user_id, event_date_time FROM transactions
  WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM known)
"""


FAR_FUTURE = "9999-12-31 23:59:59.999999"


def ownership_overlaps(ownership: DataFrame) -> DataFrame:
    """Ownership versions that overlap an earlier version of the same card.

    Versions are ordered per card by start, end and user.  A version overlaps
    when it starts at or before the latest end of the earlier versions (both
    ends are inclusive; a NULL end is open).  The running latest end is
    carried per card and start day, so no version is paired with every other
    one.  ``overlap_until`` is where the overlap stops and
    ``overlap_seconds`` its length in whole seconds.
    """
    from perkline.functions.time import epoch_micros
    from perkline.operators.bucketed import bucketed_window, time_bucket

    far = F.lit(FAR_FUTURE).cast("timestamp_ntz")
    rows = ownership.select("loyalty_card_id", "user_id", "valid_from", "valid_to",
                            F.coalesce(F.col("valid_to"), far).alias("_end"))
    reach = bucketed_window(rows.where(F.col("valid_from").isNotNull()), ["loyalty_card_id"],
                            ["valid_from", "_end", "user_id"], time_bucket("valid_from"),
                            prior_max={"_reach": F.col("_end")})
    overl = reach.where(F.col("_reach").isNotNull() & (F.col("valid_from") <= F.col("_reach")))
    until = F.least(F.col("_end"), F.col("_reach"))
    micros = epoch_micros(until) - epoch_micros("valid_from")
    seconds = F.floor(micros / F.lit(1000000)).cast("long")
    return overl.select("loyalty_card_id", "user_id", "valid_from", "valid_to", until.alias("overlap_until"),
                        seconds.alias("overlap_seconds"))


CARD_OWNERSHIP_OVERLAPS_SQL = f"""
WITH v AS (SELECT *, COALESCE(valid_to, TIMESTAMP '{FAR_FUTURE}') AS vt FROM card_ownership WHERE valid_from IS NOT NULL),
r AS (SELECT *, MAX(vt) OVER (PARTITION BY loyalty_card_id ORDER BY valid_from, vt, user_id NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v)
SELECT loyalty_card_id, user_id, valid_from, valid_to, LEAST(vt, reach) AS overlap_until,
       CAST(floor((epoch_us(LEAST(vt, reach)) - epoch_us(valid_from)) / 1000000) AS BIGINT) AS overlap_seconds
FROM r WHERE reach IS NOT NULL AND valid_from <= reach
"""
