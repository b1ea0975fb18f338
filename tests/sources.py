"""Small source folders built by tests: every table gets its declared schema,
tables not given are written empty."""

import datetime as dt
import os

from perkline.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def calendar_rows(start=D(2023, 1, 1), end=D(2025, 12, 31)):
    rows, d = [], start
    while d <= end:
        rows.append({"date": d, "year": d.year, "month": d.month, "day_of_month": d.day,
                     "day_of_week": d.isoweekday(), "day_name": d.strftime("%A"),
                     "is_weekend": d.isoweekday() >= 6, "fiscal_year": d.year if d.month >= 4 else d.year - 1,
                     "fiscal_quarter": ((d.month - 4) % 12) // 3 + 1})
        d += dt.timedelta(days=1)
    return rows


# Status codes of a made-up lookup used by the tests.
LOOKUP_ROWS = [
    {"code": 1, "status_name": "Active", "status_type": "Active", "status_group": "Linked", "status_rollup": "Active"},
    {"code": 2, "status_name": "Pending", "status_type": "Pending", "status_group": "In progress",
     "status_rollup": "Pending"},
    {"code": 3, "status_name": "Joined", "status_type": "Success", "status_group": "Linked",
     "status_rollup": "Success"},
    {"code": 4, "status_name": "Bad login", "status_type": "Error", "status_group": "User error",
     "status_rollup": "User error"},
]


def write_sources(spark, folder, **tables):
    tables.setdefault("calendar", calendar_rows())
    tables.setdefault("status_lookup", LOOKUP_ROWS)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


_ids = iter(range(1, 10 ** 9))


def ue(user, when, kind, brand="B1", channel="MERIDIAN", ref=None):
    return {"event_id": next(_ids), "event_date_time": when, "user_id": user, "event_type": kind,
            "channel": channel, "brand": brand, "external_user_ref": ref or f"ref{user}"}


def add(user, card, when, kind, auth="JOIN", plan=7, plan_name="Plan A", channel="MERIDIAN", brand="B1",
        ref=None):
    return {"event_id": next(_ids), "event_date_time": when, "user_id": user, "loyalty_card_id": card,
            "event_type": kind, "auth_type": auth, "loyalty_plan": plan, "loyalty_plan_name": plan_name,
            "channel": channel, "brand": brand, "external_user_ref": ref or f"ref{user}"}


def removal(user, card, when, channel="MERIDIAN", brand="B1", ref=None):
    return {"event_id": next(_ids), "event_date_time": when, "user_id": user, "loyalty_card_id": card,
            "channel": channel, "brand": brand, "external_user_ref": ref or f"ref{user}"}


def txn(user, card, when, amount="10.00", plan_name="Plan A", loyalty_id=None, txn_id=None):
    import decimal
    n = next(_ids)
    return {"event_id": n, "event_date_time": when, "user_id": user, "loyalty_card_id": card,
            "transaction_id": txn_id or f"t{n}", "provider_slug": "shop", "loyalty_plan_name": plan_name,
            "spend_amount": decimal.Decimal(amount), "spend_currency": "GBP",
            "loyalty_id": loyalty_id or f"m{card}"}


def card(card_id, plan_name="Plan A", company="Co A", created=T(2023, 6, 1)):
    return {"loyalty_card_id": card_id, "created": created, "loyalty_plan_id": 7,
            "loyalty_plan_name": plan_name, "loyalty_plan_company": company}
