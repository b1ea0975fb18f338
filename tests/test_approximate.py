"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

import duckdb

from perkline.plans import finance, jobs


def test_latency_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["date"], r["channel"], r["method"]): r for r in jobs.api_latency_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT CAST(date_time AS DATE) AS d, channel, method, list(response_time ORDER BY response_time) AS v
        FROM read_parquet('{folder}/api_calls.parquet') WHERE response_time IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for d, ch, m, values in rows:
        r = got[(d, ch, m)]
        n = len(values)
        assert r["calls"] == n
        assert r["p50"] <= r["p95"] <= r["p99"]
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_approx_active_members_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["date"], r["merchant"]): r["active_user"]
           for r in jobs.approx_monthly_active_members(spark, folder).collect()}
    con = duckdb.connect()
    for t in ("user_events", "transactions", "card_adds"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = {(d, m): n for d, m, _, n in con.execute(finance.REVENUE_ACTIVE_MEMBERS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= math.ceil(0.05 * n)
