"""Declared schemas of the wallet service's raw tables.

Each source is read with its declared ``StructType``.  ``USED`` lists, per
source, the columns some report reads: a source lacking one of them is
rejected at read time instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "long": LongType(),
    "string": StringType(),
    "ts": TimestampNTZType(),
    "bool": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "money": DecimalType(18, 2),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "user_events": _schema(
        "event_id long, event_date_time ts, user_id long, external_user_ref string, "
        "event_type string, is_most_recent bool, origin string, channel string, brand string, "
        "inserted_date_time ts, updated_date_time ts"),
    "card_adds": _schema(
        "event_id long, event_date_time ts, auth_type string, event_type string, "
        "loyalty_card_id long, loyalty_plan long, loyalty_plan_name string, is_most_recent bool, "
        "channel string, origin string, brand string, user_id long, external_user_ref string, "
        "email_domain string, inserted_date_time ts, updated_date_time ts"),
    "card_removals": _schema(
        "event_id long, event_date_time ts, loyalty_card_id long, loyalty_plan long, "
        "is_most_recent bool, channel string, origin string, brand string, user_id long, "
        "external_user_ref string, email_domain string, inserted_date_time ts, updated_date_time ts"),
    "transactions": _schema(
        "event_id long, event_date_time ts, user_id long, transaction_id string, "
        "provider_slug string, loyalty_plan_name string, transaction_date ts, spend_amount money, "
        "spend_currency string, loyalty_id string, loyalty_card_id long, merchant_id string, "
        "payment_account_id long, settlement_key string, inserted_date_time ts, updated_date_time ts"),
    "receipt_lines": _schema(
        "transaction_id string, line_number long, description string, quantity long, unit_price money"),
    "status_changes": _schema(
        "event_id long, event_date_time ts, loyalty_card_id long, loyalty_plan_id long, "
        "loyalty_plan_name string, from_status_id long, from_status string, to_status_id long, "
        "to_status string, is_most_recent bool, origin string, channel string, user_id long, "
        "email_domain string, inserted_date_time ts, updated_date_time ts"),
    "status_lookup": _schema(
        "code long, status_name string, status_type string, status_group string, status_rollup string"),
    "vouchers": _schema(
        "created ts, loyalty_card_id long, state string, earn_type string, voucher_code string, "
        "redemption_tracked bool, date_redeemed ts, date_issued ts, expiry_date ts, "
        "time_to_redemption long, days_left_on_vouchers long, days_valid_for long"),
    "loyalty_cards": _schema(
        "loyalty_card_id long, created ts, updated ts, loyalty_plan_id long, loyalty_plan_slug string, "
        "loyalty_plan_name string, loyalty_plan_company string, loyalty_plan_tier long, "
        "loyalty_plan_category string, join_status string, add_auth_status string, link_date ts, "
        "originating_journey string, is_deleted bool"),
    "card_ownership": _schema(
        "loyalty_card_id long, user_id long, channel string, removed bool, valid_from ts, valid_to ts"),
    "calendar": _schema(
        "date date, year long, month long, day_of_month long, day_of_week long, day_name string, "
        "is_weekend bool, fiscal_year long, fiscal_quarter long"),
    "api_calls": _schema(
        "api_id long, date_time ts, method string, path string, channel string, response_time double"),
    "users": _schema(
        "user_id long, channel_id long, date_joined ts, is_active bool, is_staff bool, is_superuser bool, "
        "is_tester bool, last_login ts, marketing_code_id long, salt string"),
}

# Columns some report reads; the rest are carried through staging.
USED: dict[str, tuple[str, ...]] = {
    "user_events": ("event_id", "event_date_time", "user_id", "external_user_ref", "event_type",
                    "channel", "brand"),
    "card_adds": ("event_id", "event_date_time", "auth_type", "event_type", "loyalty_card_id",
                  "loyalty_plan", "loyalty_plan_name", "channel", "brand", "user_id",
                  "external_user_ref"),
    "card_removals": ("event_id", "event_date_time", "loyalty_card_id", "channel", "brand",
                      "user_id", "external_user_ref"),
    "transactions": ("event_id", "event_date_time", "user_id", "transaction_id", "provider_slug",
                     "loyalty_plan_name", "spend_amount", "spend_currency", "loyalty_id",
                     "loyalty_card_id"),
    "receipt_lines": ("transaction_id", "quantity", "unit_price"),
    "status_changes": ("event_id", "event_date_time", "loyalty_card_id", "loyalty_plan_name",
                       "to_status_id", "to_status", "user_id"),
    "status_lookup": ("code", "status_type", "status_group", "status_rollup"),
    "vouchers": ("loyalty_card_id", "state", "earn_type", "voucher_code", "redemption_tracked",
                 "date_redeemed", "date_issued", "expiry_date", "time_to_redemption",
                 "days_left_on_vouchers", "days_valid_for"),
    "loyalty_cards": ("loyalty_card_id", "created", "loyalty_plan_company", "loyalty_plan_name"),
    "card_ownership": ("loyalty_card_id", "user_id", "channel", "valid_from", "valid_to"),
    "calendar": ("date",),
    "api_calls": ("api_id", "date_time", "method", "path", "channel", "response_time"),
    "users": ("user_id",),
}

#: The sources of the reports; none of them reads ``users``.
SOURCE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "users")
