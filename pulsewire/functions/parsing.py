"""Strict readings of text: JSON objects and instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INSTANT = r"^\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?\s*(Z|[+\-]\d\d:?\d\d)?)?\s*$"


def json_object(text: Column, inner: str | None = None) -> Column:
    """Whether ``text`` is one JSON object and nothing else; with ``inner``, whether it has an object under that key.

    Spark's JSON functions stop reading at the first closing brace. Here a
    second element follows the text, and is only found if the text ends
    where its object does.
    """
    kind = f"array<struct<`{inner or '~inner'}`: map<string, string>, `~end`: string>>"
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"~end":"~end"}]')), kind, _STRICT)
    first = F.get(read, F.lit(0))
    whole = (F.size(read) == 2) & (F.get(read, F.lit(1))["~end"] == "~end")
    return F.coalesce(whole & (first[inner] if inner else first).isNotNull(), F.lit(False))


def utc_instant(text: Column) -> Column:
    """An ISO-8601 date, or date and time, as a timestamp; UTC if it names no zone, null if it isn't one.

    The result depends neither on the session's time zone nor on the current day.
    """
    part = lambda i, default: F.coalesce(F.nullif(F.regexp_extract(text, _INSTANT, i), F.lit("")), F.lit(default))
    whole = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), part(4, "Z"))
    return F.when(text.rlike(_INSTANT), whole.try_cast("timestamp"))


def utc_hour(instant: Column) -> Column:
    """The start of the UTC hour of a timestamp."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
