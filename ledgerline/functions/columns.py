"""Derived columns of the card-banking data, as native Spark expressions.

Every function here takes and returns a ``Column`` and stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk score bands, highest threshold first: score >= 75 is HIGH, >= 50
# MEDIUM, >= 25 LOW; anything lower, or a null score, is UNKNOWN.
RISK_BANDS = [(75, "HIGH"), (50, "MEDIUM"), (25, "LOW")]
RISK_BAND_DEFAULT = "UNKNOWN"

# Event type to category.  Types outside these lists (including other
# letter case) are "other".
EVENT_CATEGORIES = {
    "auth": ["login", "logout", "register"],
    "commerce": ["purchase", "refund", "cart_add"],
    "engagement": ["page_view", "click", "search"],
}
EVENT_CATEGORY_DEFAULT = "other"

# Top-level payload keys that mark an event as carrying personal data.
PII_KEYS = ["email", "phone", "ssn"]

_SPACE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_band(score: Column | str, bands=RISK_BANDS, default: str = RISK_BAND_DEFAULT) -> Column:
    """Band a numeric score by descending thresholds; null scores get the default."""
    score = _col(score)
    expr = None
    for threshold, label in bands:
        cond = score >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def event_category(event_type: Column | str, categories=EVENT_CATEGORIES,
                   default: str = EVENT_CATEGORY_DEFAULT) -> Column:
    """Map an event type to its category by exact, case-sensitive match."""
    event_type = _col(event_type)
    expr = None
    for category, types in categories.items():
        cond = event_type.isin(types)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default))


def strip_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line and form feeds)."""
    return F.btrim(_col(text), F.lit(" \t\n\r\x0b\x0c"))


def json_is_valid(text: Column | str) -> Column:
    """True when the text is exactly one JSON value with nothing after it.

    The text must be the only item of an array and also the value of an
    object's key.  Trailing text that closes one of them early leaves the
    other malformed.  Never null.
    """
    text = _col(text)
    item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(item & value, F.lit(False))


def json_is_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, repeated keys allowed."""
    trimmed = strip_space(text)
    return json_is_valid(text) & F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def json_object_is_valid(text: Column | str) -> Column:
    """True when the text is one JSON object without repeated keys or trailing text."""
    return json_is_object(text) & F.coalesce(F.try_parse_json(_col(text)).isNotNull(), F.lit(False))


def flag_pii(payload: Column | str, keys=PII_KEYS) -> Column:
    """True when a JSON object payload has one of the keys at top level.

    A key with a null value still counts; nested keys, other letter case,
    arrays and null payloads do not.  Never null.
    """
    payload = _col(payload)
    found = F.arrays_overlap(F.json_object_keys(payload), F.array(*[F.lit(k) for k in keys]))
    return F.coalesce(found, F.lit(False))


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Milliseconds since 1970 UTC, as digits text or a number, to a timestamp."""
    text = _col(millis).cast("string")
    return F.when(text.rlike(_DIGITS), F.timestamp_millis(text.try_cast("bigint")))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Date-time text to a timestamp read as UTC.

    Accepts ``YYYY-MM-DD HH:MM:SS`` and ISO ``YYYY-MM-DDTHH:MM:SS[.f]Z``;
    epoch digits, bare dates and other text give null.  Both forms are
    rewritten to ISO with ``Z`` so the session time zone does not matter.
    """
    text = _col(text)
    iso = (F.when(text.rlike(_SPACE_TIMESTAMP), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
           .when(text.rlike(_ISO_TIMESTAMP), text))
    return iso.try_cast("timestamp")


def parse_iso_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; other forms and impossible dates give null."""
    text = _col(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def decimal_from_text(text: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text (surrounding spaces ignored) to DECIMAL(p, s).

    Rounds half up to the scale; exponents, decimal commas, other text and
    values that overflow the type give null.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast(f"decimal({precision},{scale})"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def days_before(day: Column | str, days: int) -> Column:
    """A date minus a number of days."""
    return F.date_sub(_col(day), days)
