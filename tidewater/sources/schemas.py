"""Declared schemas of every input table.

Jobs read with these schemas rather than inferring types, so that codes with
significant leading zeros stay text and a changed upstream type fails loudly
at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_F = T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Daily news-event export: the numeric event id, then every field as raw text.
NEWS_EVENT_COLUMNS = (
    "day", "month_year", "year", "fraction_date", "actor_code", "actor_name",
    "actor_country", "actor2_code", "actor2_name", "is_root_event", "event_code",
    "event_base_code", "event_root_code", "quad_class", "goldstein_scale",
    "num_mentions", "num_sources", "num_articles", "avg_tone", "actor2_place",
    "action_place", "date_added", "source_url",
)
NEWS_EVENTS = _struct(("event_id", _L), *((c, _S) for c in NEWS_EVENT_COLUMNS))

# Full news exports of 58 fields, in file order.
_ACTOR_FIELDS = ("code", "name", "country", "known_group", "ethnic", "religion1", "religion2",
                 "type1", "type2", "type3")
_PLACE_FIELDS = ("place_type", "place", "place_country", "place_region", "place_latitude",
                 "place_longitude", "place_feature")
FULL_NEWS_EVENTS = _struct(
    ("event_id", _L), *((c, _S) for c in (
        "day", "month_year", "year", "fraction_date",
        *(f"actor1_{f}" for f in _ACTOR_FIELDS), *(f"actor2_{f}" for f in _ACTOR_FIELDS),
        "is_root_event", "event_code", "event_base_code", "event_root_code", "quad_class",
        "goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone",
        *(f"{who}_{f}" for who in ("actor1", "actor2", "action") for f in _PLACE_FIELDS),
        "date_added", "source_url")))

# Event-code dictionary: codes stay text ('010' and '10' are different codes).
EVENT_CODES = _struct(("code", _S), ("description", _S))

POSTS = _struct(
    ("id", _S),
    ("posted_time", _S),
    ("verb", _S),
    ("actor", _struct(("id", _S), ("display_name", _S), ("preferred_username", _S))),
    ("object", _struct(
        ("body", _S),
        ("actor", _struct(("languages", T.ArrayType(_S)))),
        ("generator", _struct(("display_name", _S), ("link", _S))),
    )),
)

STATUSES = _struct(
    ("status_id", _L), ("created_at", T.TimestampType()), ("user_id", _L),
    ("screen_name", _S), ("lang", _S), ("text", _S),
)

INVOICE_LINES = _struct(
    ("invoice_no", _S), ("stock_code", _S), ("description", _S), ("quantity", _I),
    ("invoice_date", _S), ("unit_price", _D), ("customer_id", _I), ("country", _S),
)

MOVIES = _struct(("movie_id", _L), ("title", _S), ("genres", _S))
RATINGS = _struct(("user_id", _L), ("movie_id", _L), ("rating", _F), ("ts", _L))
PERSONAL_RATINGS = _struct(("user_id", _L), ("movie_id", _L), ("rating", _F), ("ts", _L),
                           ("title", _S))

# The eight clinical measurements, in the order they enter the feature vector.
PATIENT_FEATURES = (
    "pregnancy", "glucose", "arterial_pressure", "skin_thickness", "insulin",
    "body_mass_index", "heredity", "age",
)
PATIENTS = _struct(
    ("patient_id", _L), ("pregnancy", _I), ("glucose", _I), ("arterial_pressure", _I),
    ("skin_thickness", _I), ("insulin", _I), ("body_mass_index", _D), ("heredity", _D),
    ("age", _I), ("diabet", _I),
)

# Raw line tables: a line number and the line text.
RAW_LINES = _struct(("line_no", _L), ("value", _S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "news_events": NEWS_EVENTS,
    "event_codes": EVENT_CODES,
    "posts": POSTS,
    "statuses": STATUSES,
    "invoice_lines": INVOICE_LINES,
    "movies": MOVIES,
    "ratings": RATINGS,
    "personal_ratings": PERSONAL_RATINGS,
    "patients": PATIENTS,
    "hero_lines": RAW_LINES,
    "number_lines": RAW_LINES,
    "text_lines": RAW_LINES,
}
