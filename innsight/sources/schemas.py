"""Declared schemas of the twelve source tables.

Every read is checked against these: a missing column or a column of another type fails the read
instead of producing quietly wrong numbers later.  Extra columns in a file are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLOOR_AREA = _schema(
    ("rooms_m2", T.DoubleType()), ("dining_m2", T.DoubleType()), ("events_m2", T.DoubleType()),
    ("wellness_m2", T.DoubleType()), ("accuracy_grade", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "properties": _schema(
        ("property_id", T.LongType()), ("property_name", T.StringType()),
        ("is_deleted", T.BooleanType()), ("subscription_state", T.StringType()),
        ("created_at", TS), ("go_live_date", T.DateType()), ("country", T.StringType()),
        ("segment", T.StringType()), ("hotel_class", T.StringType()), ("city", T.StringType()),
        ("address_json", T.StringType()), ("floor_area", FLOOR_AREA),
    ),
    "reservations": _schema(
        ("reservation_id", T.LongType()), ("property_id", T.LongType()),
        ("attributes_key", T.LongType()), ("created_at", TS), ("arrival_at", TS),
        ("departure_at", TS), ("canceled_at", TS), ("state_code", T.IntegerType()),
        ("is_deleted", T.BooleanType()), ("guests", T.IntegerType()),
        ("online_checkin_finished_at", TS), ("loaded_at", TS),
    ),
    "reservation_attributes": _schema(
        ("attributes_key", T.LongType()), ("origin", T.StringType()),
        ("sub_origin", T.StringType()),
    ),
    "room_days": _schema(
        ("property_id", T.LongType()), ("stay_date", T.DateType()),
        ("currency_code", T.StringType()), ("rooms_occupied", T.LongType()),
        ("rooms_available", T.LongType()), ("revenue_base", MONEY), ("revenue_local", MONEY),
    ),
    "otb_snapshots": _schema(
        ("property_id", T.LongType()), ("snapshot_date", T.DateType()),
        ("stay_date", T.DateType()), ("currency_code", T.StringType()),
        ("rooms_occupied", T.LongType()), ("rooms_available", T.LongType()),
        ("revenue_base", MONEY), ("revenue_local", MONEY),
    ),
    "booking_summary": _schema(
        ("property_id", T.LongType()), ("arrival_at", TS), ("created_date", T.DateType()),
        ("state", T.StringType()), ("origin", T.StringType()), ("sub_origin", T.StringType()),
        ("lead_days", T.IntegerType()), ("nights", T.IntegerType()),
        ("guests", T.IntegerType()), ("reservation_count", T.LongType()),
    ),
    "revenue_days": _schema(
        ("property_id", T.LongType()), ("revenue_date", T.DateType()),
        ("category", T.StringType()), ("revenue_type", T.StringType()),
        ("currency_code", T.StringType()), ("net_base", MONEY), ("net_local", MONEY),
    ),
    "upsell_channels": _schema(
        ("property_id", T.LongType()), ("checkin_date", T.DateType()),
        ("n_booking_engine", T.LongType()), ("n_kiosk", T.LongType()),
        ("n_guest_portal", T.LongType()), ("n_front_desk", T.LongType()),
        ("avg_booking_engine", MONEY), ("avg_kiosk", MONEY),
        ("avg_guest_portal", MONEY), ("avg_front_desk", MONEY),
    ),
    "upsell_products": _schema(
        ("property_id", T.LongType()), ("checkin_date", T.DateType()),
        ("product_name", T.StringType()), ("category", T.StringType()),
        ("upsells", T.LongType()), ("gross_base", MONEY),
    ),
    "checkin_days": _schema(
        ("property_id", T.LongType()), ("checkin_date", T.DateType()),
        ("n_kiosk", T.LongType()), ("n_third_party_kiosk", T.LongType()),
        ("n_front_desk", T.LongType()), ("n_digital_key_opened", T.LongType()),
        ("n_digital_key_unopened", T.LongType()),
    ),
    "transactions": _schema(
        ("transaction_id", T.LongType()), ("property_id", T.LongType()), ("created_at", TS),
        ("state", T.StringType()), ("payment_type", T.StringType()), ("is_card", T.BooleanType()),
        ("card_network", T.StringType()), ("amount", MONEY), ("currency_code", T.StringType()),
    ),
    "fx_rates": _schema(
        ("currency_code", T.StringType()), ("rate", RATE), ("valid_from", T.DateType()),
        ("valid_to", T.DateType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` holds every declared column of ``name``."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for declared in SCHEMAS[name].fields:
        if declared.name not in found:
            problems.append(f"missing column {declared.name}")
        elif not _same_type(found[declared.name], declared.dataType):
            problems.append(
                f"column {declared.name} is {found[declared.name].simpleString()}, "
                f"declared {declared.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(f.name in fa and _same_type(fa[f.name], f.dataType) for f in b.fields)
    return a == b
