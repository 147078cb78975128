"""Wire records: JSON encoding and decoding, dates and counters, UTC time buckets.

Message fields are parsed as VARIANT, which keeps each field's JSON type.  That lets the parser tell a string ``tweet`` from a
number, and a JSON integer counter from a float, without any Python.

Time helpers work on epoch seconds, so days and hours are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import _col

WIRE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?\z"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


# ---------------------------------------------------------------- time helpers

def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def utc_string(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant, in UTC."""
    seconds = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    part = lambda size, most: F.lpad(F.pmod(F.floor(seconds / size), F.lit(most)).cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit(" "), F.concat_ws(":", part(3600, 24), part(60, 60), part(1, 60)))


def parse_wire_date(s: Column | str, allow_offset: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, read as UTC, optionally followed by an offset
    ``+HH:MM`` or ``-HH:MM`` that is applied.  Anything else, impossible dates
    included, gives null."""
    c = _col(s)
    pattern = WIRE_DATE_PATTERN if allow_offset else r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
    with_offset = F.when(F.length(c) == 19, F.concat(c, F.lit("+00:00"))).otherwise(c)
    parsed = F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(pattern), parsed)


def digits_to_long(s: Column | str) -> Column:
    """BIGINT of a string of ASCII digits; null otherwise or on overflow."""
    c = _col(s)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def decimal_to_double(s: Column | str) -> Column:
    """DOUBLE of a decimal number written as text; null otherwise, as for ``NaN`` or ``0.9d``."""
    c = _col(s)
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), c.try_cast("double"))


# ---------------------------------------------------------------- decoding

def decode_value(value: Column | str) -> Column:
    """The message value as text, null when null."""
    return _col(value).cast("string")


#: The wire fields, each keeping its JSON type.
_FIELDS = "struct<post_id: variant, date: variant, tweet: variant, favourites_count: variant>"


#: The rest of the options' defaults reject what JSON does not allow.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enveloped(value: Column) -> Column:
    """The value parsed inside an envelope with a closing mark, which is lost when the
    value is cut or followed by more text.  Unknown fields are ignored, and of a repeated key the last counts.

    The envelope holds the value twice, as the element of an array and as the field of an object.  Text that closes
    one of them and goes on cannot close the other, so only one whole JSON value fits both."""
    text = value.cast("string")
    envelope = F.concat(F.lit('{"value":['), text, F.lit('],"again":{"value":'), text, F.lit('},"whole":true}'))
    return F.from_json(F.when(F.is_valid_utf8(value), envelope), f"value array<{_FIELDS}>, whole boolean", _STRICT)


def _is_string(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def _text_of(field: Column) -> Column:
    """A field that is a JSON string, else null."""
    return F.when(_is_string(field), F.try_variant_get(field, "$", "string"))


def _counter_of(field: Column) -> Column:
    """A JSON integer, or a string of ASCII digits, as BIGINT; else null."""
    return (F.when(F.schema_of_variant(field).isin(_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint"))
            .otherwise(digits_to_long(_text_of(field))))


def decoded(value: Column | str) -> Column:
    """One struct in an array, for ``inline``: post_id, date, tweet, favourites_count and reason.

    ``reason`` says why a message cannot become a post, or is null when it can: ``null_value``,
    ``empty``, ``bad_json`` (invalid UTF-8, invalid JSON, or not an object), ``no_text`` (tweet
    missing, null or not a string).  Going through an array parses each value once,
    however many fields and filters use it."""
    raw = _col(value)

    def fields(envelope: Column) -> Column:
        v = F.when(envelope["whole"] & (F.size(envelope["value"]) == 1), F.get(envelope["value"], F.lit(0)))
        reason = (F.when(raw.isNull(), F.lit("null_value"))
                  .when(F.length(raw) == 0, F.lit("empty"))
                  .when(v.isNull(), F.lit("bad_json"))
                  .when(~_is_string(v["tweet"]), F.lit("no_text")))
        return F.struct(_text_of(v["post_id"]).alias("post_id"), parse_wire_date(_text_of(v["date"])).alias("date"),
                        _text_of(v["tweet"]).alias("tweet"), _counter_of(v["favourites_count"]).alias("favourites_count"),
                        reason.alias("reason"))
    return F.transform(F.array(_enveloped(raw)), fields)


# ---------------------------------------------------------------- encoding

def json_record(**fields: Column) -> Column:
    """ASCII JSON object of the fields, non-ASCII escaped as ``\\uXXXX`` and nulls
    written as ``null``, as bytes."""
    s = F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                  {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"})
    return s.cast("binary")
