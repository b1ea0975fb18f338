"""perkline: loyalty-programme reporting on Spark.

Turns the event logs of a loyalty-card wallet service (sign-ups, card adds and
removals, card status changes, purchases, vouchers and API calls) into
reporting tables, built from a small set of reusable event-history operators
that run as ordinary Spark DataFrame plans.

Layout:
    sources    declared schemas, readers, staging, quality checks and sinks
    functions  column-level helpers (day and month keys, boundary counts, hashing)
    operators  reusable DataFrame -> DataFrame event-history operators
    plans      the shared timelines and every report, plus the refresh jobs
    streaming  incremental versions of reports fed by Structured Streaming
"""

from perkline.settings import DEPLOYMENT, ReportSettings

__all__ = ["DEPLOYMENT", "ReportSettings"]
