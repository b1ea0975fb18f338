"""Operators against brute force on random small inputs, odd rows included
(NULL ends, empty and reversed intervals, repeated rows, calendar gaps)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkline.functions.time import boundary_diff
from perkline.operators.intervals import daily_distinct_stock, daily_stock, merge_overlaps
from perkline.operators.sequences import episodes, inherit_from_previous, state_changes, with_eventually

BASE = dt.date(2024, 1, 1)
SCHEMA = T.StructType([T.StructField("g", T.StringType()), T.StructField("e", T.StringType()),
                       T.StructField("k", T.StringType()), T.StructField("valid_from", T.DateType()),
                       T.StructField("valid_to", T.DateType())])


def _random_intervals(seed, n=120):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        s = BASE + dt.timedelta(days=rnd.randint(0, 40))
        end = None if rnd.random() < 0.2 else s + dt.timedelta(days=rnd.randint(-3, 15))
        rows.append((rnd.choice(["a", "b", None]), rnd.choice(["x", "y", None]), rnd.choice(["p", "q"]), s, end))
    rows += rows[:5]
    return rows


def _calendar(spark, gaps):
    days = [BASE + dt.timedelta(days=i) for i in range(0, 70) if i not in gaps]
    return spark.createDataFrame([(d,) for d in days], "date date")


def _brute_stock(rows, days, last):
    out = {}
    for g, e, k, s, end in rows:
        for d in days:
            if d <= last and s <= d and (end is None or d < end):
                c = out.setdefault((d, g), [0, 0])
                c[0] += k == "p"
                c[1] += k == "q"
    return {key: tuple(v) for key, v in out.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_stock_equals_range_join(spark, seed):
    rows = _random_intervals(seed)
    gaps = {5, 6, 30}
    last = BASE + dt.timedelta(days=35)
    cal = _calendar(spark, gaps)
    df = spark.createDataFrame(rows, SCHEMA)
    got = daily_stock(df, cal, ["g"], {"p": F.col("k") == "p", "q": F.col("k") == "q"}, last)
    got = {(r["date"], r["g"]): (r["p"], r["q"]) for r in got.collect()}
    days = [r["date"] for r in cal.collect()]
    assert got == _brute_stock(rows, days, last)


@pytest.mark.parametrize("seed", [4, 5])
def test_daily_distinct_stock_counts_each_entity_once(spark, seed):
    rows = _random_intervals(seed)
    last = BASE + dt.timedelta(days=50)
    cal = _calendar(spark, {12})
    df = spark.createDataFrame(rows, SCHEMA)
    got = daily_distinct_stock(df, cal, ["g"], "e", "n", last)
    got = {(r["date"], r["g"]): r["n"] for r in got.collect()}
    want = {}
    days = [r["date"] for r in cal.collect()]
    for d in days:
        if d > last:
            continue
        for g in ("a", "b", None):
            cover = [e for gg, e, k, s, end in rows if gg == g and s <= d and (end is None or d < end)]
            if cover:
                want[(d, g)] = len({e for e in cover if e is not None})
    assert got == want


def test_merge_overlaps_keeps_coverage(spark):
    rows = _random_intervals(7)
    df = spark.createDataFrame(rows, SCHEMA)
    merged = merge_overlaps(df, ["g"]).collect()
    for g in ("a", "b", None):
        mine = [(r["valid_from"], r["valid_to"]) for r in merged if r["g"] == g]
        for d in (BASE + dt.timedelta(days=i) for i in range(60)):
            want = any(s <= d and (end is None or d < end) for gg, e, k, s, end in rows if gg == g)
            hits = sum(1 for s, end in mine if s <= d and (end is None or d < end))
            assert hits == (1 if want else 0)


def test_boundary_diff_counts_crossings(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59, 59, 999500), dt.datetime(2024, 1, 2, 0, 0, 0, 100),
                                 dt.datetime(2024, 1, 1, 0, 0, 1), None)],
                               "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz, n timestamp_ntz")
    r = df.select(*[boundary_diff(u, "a", "b").alias(u) for u in ("days", "hours", "mins", "seconds", "milliseconds")],
                  boundary_diff("days", "c", "a").alias("same_day"), boundary_diff("days", "a", "n").alias("open")
                  ).first()
    assert [r[u] for u in ("days", "hours", "mins", "seconds", "milliseconds")] == [1, 1, 1, 1, 1]
    assert r["same_day"] == 0 and r["open"] is None


def test_episodes_share_ties_and_close_on_success(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("r", t, "FAILED"), ("r", t + dt.timedelta(hours=1), "SUCCESS"), ("r", t + dt.timedelta(hours=2), "FAILED"),
            ("r", t + dt.timedelta(hours=3), "SUCCESS"), ("r", t + dt.timedelta(hours=3), "SUCCESS"),
            (None, t, "SUCCESS")]
    df = spark.createDataFrame(rows, "ref string, ts timestamp_ntz, kind string")
    got = sorted((r["ref"] or "", r["ts"], r["kind"], r["episode"])
                 for r in episodes(df, ["ref"], "ts", F.col("kind") == "SUCCESS").collect())
    assert [g[3] for g in got] == [0, 0, 0, 1, 2, 2]


def test_eventually_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b"]), i, rnd.choice(["S", "E", "P"])) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, pos int, t string")
    got = {(r["k"], r["pos"]): r["later"]
           for r in with_eventually(df, ["k"], ["pos"], F.col("t") == "S", "later").collect()}
    for k, pos, _ in rows:
        assert got[(k, pos)] == any(kk == k and p > pos and t == "S" for kk, p, t in rows)


def test_bucketed_window_equals_plain_windows(spark):
    from pyspark.sql import Window

    from perkline.operators.bucketed import Matching, bucketed_window
    from perkline.operators.sequences import last_where, ordered

    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        value = rnd.randint(0, 5) if rnd.random() < 0.9 else None
        rows.append((rnd.choice(["a", "b", None]), ts, i, rnd.choice(["S", "E", "P", None]), value))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id int, t string, v int")
    order = ["ts", "id"]
    got = bucketed_window(
        df, ["k"], order, F.to_date("ts"),
        lags={"pv": F.col("v"), "pt": F.col("t")}, leads={"nv": F.col("v"), "nts": F.col("ts")},
        last_matching={"lm": Matching(F.col("t") == "S", F.col("v")),
                       "lmx": Matching(F.col("t") == "E", F.col("ts"), False)},
        next_matching={"nm": Matching(F.col("t") == "P", F.col("v"))},
        running_counts={"rc": F.col("t") == "S"}, any_later={"al": F.col("t") == "E"})
    w = ordered(["k"], order)
    back = ordered(["k"], order, True).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"), F.lead("v").over(w).alias("nv"),
        F.lead("ts").over(w).alias("nts"),
        F.last(F.when(F.col("t") == "S", F.struct(F.col("v").alias("x"))), True)
         .over(w.rowsBetween(Window.unboundedPreceding, 0)).getField("x").alias("lm"),
        last_where(["k"], order, F.col("t") == "E", F.col("ts"), include_current=False).alias("lmx"),
        F.last(F.when(F.col("t") == "P", F.struct(F.col("v").alias("x"))), True).over(back).getField("x").alias("nm"),
        F.sum(F.when(F.col("t") == "S", 1).otherwise(0)).over(Window.partitionBy("k").orderBy("ts")).alias("rc"),
        F.coalesce(F.max(F.when(F.col("t") == "E", True)).over(back), F.lit(False)).alias("al"))
    cols = ["k", "id", "pv", "pt", "nv", "nts", "lm", "lmx", "nm", "rc", "al"]
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))


def test_pair_open_close(spark):
    from perkline.operators.lifecycle import pair_open_close

    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, 1, "CREATED"), (1, t + dt.timedelta(days=1), 2, "DELETED"),
            (2, t, 3, "CREATED"), (2, t + dt.timedelta(days=1), 4, "REFRESH"), (2, t + dt.timedelta(days=2), 5, "DELETED"),
            (3, t, 6, "CREATED"), (None, t, 7, "CREATED"), (4, t, 8, "DELETED")]
    df = spark.createDataFrame(rows, "u long, ts timestamp_ntz, id long, kind string")
    got = sorted((r["u"] or 0, r["id"], r["event"])
                 for r in pair_open_close(df, ["u"], "ts", "id", "kind", "CREATED", "DELETED", "OPEN", "CLOSE").collect())
    assert got == [(0, 7, "OPEN"), (1, 1, "OPEN"), (1, 2, "CLOSE"), (3, 6, "OPEN")]


def test_fan_out_to_prior(spark):
    from perkline.operators.lifecycle import fan_out_to_prior

    t = dt.datetime(2024, 1, 10)
    events = spark.createDataFrame([(1, "b", t, None), (1, "c", t, None), (None, "b", t, None)],
                                   "u long, brand string, ts timestamp_ntz, plan string")
    anchors = spark.createDataFrame([(1, "b", t - dt.timedelta(days=2), "p1"), (1, "b", t - dt.timedelta(days=1), "p2"),
                                     (1, "b", t, "same-time"), (None, "b", t - dt.timedelta(days=1), "null-key")],
                                    "u long, brand string, ts timestamp_ntz, plan string")
    got = sorted((r["u"] or 0, r["brand"], r["plan"] or "")
                 for r in fan_out_to_prior(events, anchors, ["u", "brand"], "ts", ["plan"]).collect())
    assert got == [(0, "b", ""), (1, "b", "p1"), (1, "b", "p2"), (1, "c", "")]


def test_inactivity_timers_and_running_balance(spark):
    from perkline.operators.lifecycle import inactivity_timers, running_balance

    t = dt.datetime(2024, 1, 1, 9, 30)
    df = spark.createDataFrame([(1, t, "A", 5), (2, t, "B", 6)], "k long, ts timestamp_ntz, kind string, x long")
    out = inactivity_timers(df, "ts", "kind", F.col("kind") == "A", F.lit("TIMER"), 30, reset={"x": F.lit(None)})
    got = sorted((r["k"], r["ts"], r["kind"], r["x"]) for r in out.collect())
    assert got == [(1, t, "A", 5), (1, t + dt.timedelta(days=30), "TIMER", None), (2, t, "B", 6)]
    ch = spark.createDataFrame([(dt.date(2024, 1, d), "b", p, m) for d, p, m in ((1, 2, 0), (2, 0, 1), (3, 1, 1))],
                               "date date, brand string, plus long, minus long")
    bal = sorted((r["date"], r["chg"], r["tot"]) for r in
                 running_balance(ch, ["brand"], "date", "plus", "minus", "chg", "tot").collect())
    assert [(c, t_) for _, c, t_ in bal] == [(2, 2), (-1, 1), (0, 1)]


def test_null_is_a_state(spark):
    df = spark.createDataFrame([(1, t, s) for t, s in enumerate([None, None, "A", "A", None, "A"])],
                               "k int, t int, s string")
    got = sorted((r["t"], r["s"]) for r in state_changes(df, ["k"], ["t"], "s").collect())
    assert got == [(0, None), (2, "A"), (4, None), (5, "A")]


def test_inherit_from_previous_keeps_rows_with_null_kinds(spark):
    rows = [(1, 0, "request", "red"), (1, 1, "success", "x"), (1, 2, "success", "y"), (1, 3, None, "z")]
    df = spark.createDataFrame(rows, "k int, t int, kind string, colour string")
    out = inherit_from_previous(df, ["k"], ["t"], F.col("kind") == "success", F.col("kind") == "request", ["colour"])
    assert sorted(map(tuple, (r[1:] for r in out.collect()))) == [(0, "request", "red"), (1, "success", "red"),
                                                                  (3, None, "z")]


def test_boundary_diff_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # 01:30 on this date does not exist on London clocks; wall-clock values must still count
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 2, 10))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(*[boundary_diff(u, "a", "b").alias(u) for u in ("days", "hours", "mins", "seconds")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["days"], r["hours"], r["mins"], r["seconds"]) == (0, 1, 40, 2400)
