"""Decode raw JSON messages of the event topic into typed events.

Every message lands in exactly one of two outputs: the typed events, or the
quarantine with a reason. Fields are read as variants by Spark's own JSON parser, so
the whole decode stays in the JVM and a value's JSON type (string, number,
null, absent) is known exactly.

Acceptance rules:

- the message is one JSON object (else ``malformed``);
- ``event_time`` is a string that parses under ``parse_event_time``
  (else ``bad_time``);
- ``price`` is absent or null (0.0), a JSON number, or a string holding an
  optionally signed plain decimal number (else ``bad_price``).

``event_type``, ``category_code`` and ``brand`` are copied as text; a string
``user_id`` is copied exactly and an integer becomes its decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.barriers import computed_once
from vitrine.functions.time import parse_event_time
from vitrine.sources.event_log import EVENT_COLUMNS

MALFORMED, BAD_TIME, BAD_PRICE = "malformed", "bad_time", "bad_price"

# JSON insignificant whitespace at either end of a message.
_OPENS_OBJECT = r"^[ \t\r\n]*\{"
_CLOSES_OBJECT = r"\}[ \t\r\n]*\z"
# An optionally signed plain decimal number written as text.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type(value: Column) -> Column:
    """Variant type name of a value: 'STRING', 'BIGINT', 'VOID' (JSON null)...; null if absent."""
    return F.schema_of_variant(value)


def _is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _is_integer_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")


def decode_messages(messages: DataFrame, identity=("log_offset",)) -> DataFrame:
    """Every message with its decoded fields and ``reason`` (null when accepted).

    ``identity`` names the columns that tell messages apart. The JSON text is
    parsed once per message: each step is its own projection, and Spark does
    not merge a projection into the next when that would repeat a non-trivial
    expression such as the parse. Only the fields of an event are read; of a
    field that comes twice the last value counts.
    """
    msg = F.col("msg_value")
    parsed = messages.select(
        *identity,
        "msg_value",
        # The parser ignores what follows the first value. An end marker after the
        # message shows whether the parser came that far, past one value exactly.
        # A hash of the message serves, as no message holds its own.
        F.from_json(F.concat(F.lit("["), msg, F.lit(',{"end":'), F.xxhash64(msg), F.lit("}]")), _WRAPPED, _STRICT).alias("wrapped"),
    )
    first, second = F.get("wrapped", F.lit(0)), F.get("wrapped", F.lit(1))
    is_object = (
        msg.rlike(_OPENS_OBJECT)
        & msg.rlike(_CLOSES_OBJECT)
        & (F.size("wrapped") == 2)
        & second["end"].eqNullSafe(F.xxhash64(msg))
    )
    objects = parsed.select(*identity, "msg_value", is_object.alias("is_object"), F.when(is_object, first).alias("obj"))
    fields = objects.select(*identity, "msg_value", "is_object", *[F.col("obj")[name].alias(name) for name in _FIELDS])
    typed = fields.select(
        *identity,
        "msg_value",
        "is_object",
        *[F.col(name) for name in _FIELDS],
        *[_json_type(F.col(name)).alias(f"{name}_type") for name in ("event_time", "price", "user_id")],
    )

    def text(name: str) -> Column:
        return F.try_variant_get(name, "$", "string")

    raw_time = F.when(F.col("event_time_type") == "STRING", text("event_time"))
    price_type, price_text = F.col("price_type"), text("price")
    price = (
        F.when(price_type.isNull() | (price_type == "VOID"), F.lit(0.0))
        .when(_is_number_type(price_type), F.try_variant_get("price", "$", "double"))
        .when((price_type == "STRING") & price_text.rlike(PLAIN_DECIMAL), price_text.cast("double"))
    )
    user_type = F.col("user_id_type")
    decoded = typed.select(
        *identity,
        "msg_value",
        "is_object",
        raw_time.alias("raw_time"),
        text("event_type").alias("event_type"),
        text("category_code").alias("category_code"),
        text("brand").alias("brand"),
        F.when((user_type == "STRING") | _is_integer_type(user_type), text("user_id"))
        .when(user_type == "DOUBLE", _long_integer("user_id"))
        .alias("user_id"),
        price.alias("price"),
    ).withColumn("event_time", parse_event_time(F.col("raw_time")))
    reason = (
        F.when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit(MALFORMED))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
    )
    return computed_once(decoded.withColumn("reason", reason))


def _long_integer(name: str) -> Column:
    """The digits of an integer that is too long for a number type; null for any other number."""
    digits = F.from_json("msg_value", f"{name} string", _STRICT)[name]
    return F.when(digits.rlike(r"^-?[0-9]+\z"), digits)


_FIELDS = ("event_time", "event_type", "category_code", "brand", "user_id", "price")
# Neither texts in single quotes nor NaN are JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPED = f"array<struct<{', '.join(f'{name}: variant' for name in _FIELDS)}, end: bigint>>"


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("log_offset", "reason", "msg_value")


def ingest_json_events(messages: DataFrame) -> DataFrame:
    """Typed events of every good message."""
    return accepted(decode_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """``(log_offset, reason, msg_value)`` of every message that is not an event."""
    return rejected(decode_messages(messages))


def normalize_event_time(messages: DataFrame) -> DataFrame:
    """``(log_offset, raw_time, event_time)`` for every message that is a JSON object."""
    decoded = decode_messages(messages)
    return decoded.where(F.col("is_object")).select("log_offset", "raw_time", "event_time")


class RejectedMessageError(RuntimeError):
    """Raised by a strict ingest on the first message that is not an event."""


def check_strict(rejects: DataFrame) -> None:
    """Fail when any message is rejected, naming the first one in log order."""
    first = rejects.orderBy("log_offset").select("log_offset", "reason").limit(1).collect()
    if first:
        raise RejectedMessageError(
            f"message at offset {first[0]['log_offset']} rejected: {first[0]['reason']}"
        )


# Reference SQL (DuckDB) for the decode: JSON checked with DuckDB's own parser,
# event time rebuilt from its text fields and offset.
_DECODE_SQL = r"""
WITH m AS (
  SELECT log_offset, msg_value,
         CASE WHEN coalesce(json_valid(msg_value), false) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_obj
  FROM wire_messages),
g AS (SELECT *, CASE WHEN is_obj THEN msg_value END AS doc FROM m),
f AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.event_time') = 'VARCHAR'
         THEN json_extract_string(doc, '$.event_time') END AS raw_time,
    json_type(doc, '$.price') AS price_type,
    json_extract_string(doc, '$.price') AS price_text,
    json_type(doc, '$.user_id') AS user_type
  FROM g),
p AS (
  SELECT *, regexp_extract(replace(replace(raw_time, ' UTC', 'Z'), ' ', 'T'),
    '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'dotfrac', 'frac', 'zone', 'sign', 'oh', 'om']) AS parts
  FROM f),
t AS (
  SELECT *,
    CASE WHEN parts.y <> '' AND TRY_CAST(parts.h AS INT) < 24 AND TRY_CAST(parts.mi AS INT) < 60 AND TRY_CAST(parts.s AS INT) < 60
              AND (parts.zone = 'Z' OR (TRY_CAST(parts.oh AS INT) * 60 + TRY_CAST(parts.om AS INT) <= 18 * 60 AND TRY_CAST(parts.om AS INT) < 60))
         THEN epoch_us(try_cast(parts.y || '-' || parts.mo || '-' || parts.d AS DATE))
              + TRY_CAST(parts.h AS BIGINT) * 3600000000 + TRY_CAST(parts.mi AS BIGINT) * 60000000 + TRY_CAST(parts.s AS BIGINT) * 1000000
              + CASE WHEN parts.frac = '' THEN 0 ELSE left(rpad(parts.frac, 6, '0'), 6)::BIGINT END
              - CASE WHEN parts.zone = 'Z' THEN 0
                     ELSE (CASE parts.sign WHEN '-' THEN -1 ELSE 1 END)
                          * (TRY_CAST(parts.oh AS BIGINT) * 3600 + TRY_CAST(parts.om AS BIGINT) * 60) * 1000000 END
    END AS event_us,
    CASE WHEN price_type IS NULL OR price_type = 'NULL' THEN 0.0
         WHEN price_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN price_text::DOUBLE
         WHEN price_type = 'VARCHAR'
              AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN price_text::DOUBLE
    END AS price
  FROM p),
r AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'malformed' WHEN event_us IS NULL THEN 'bad_time'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM t)
"""
INGEST_JSON_EVENTS_SQL = _DECODE_SQL + r"""
SELECT log_offset, make_timestamp(event_us) AS event_time,
       json_extract_string(doc, '$.event_type') AS event_type,
       json_extract_string(doc, '$.category_code') AS category_code,
       json_extract_string(doc, '$.brand') AS brand,
       CASE WHEN user_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN json_extract_string(doc, '$.user_id') END AS user_id,
       price
FROM r WHERE reason IS NULL
"""
REJECTED_MESSAGES_SQL = _DECODE_SQL + "SELECT log_offset, reason, msg_value FROM r WHERE reason IS NOT NULL"
NORMALIZE_EVENT_TIME_SQL = _DECODE_SQL + """
SELECT log_offset, raw_time, make_timestamp(event_us) AS event_time FROM r WHERE is_obj
"""
