"""Chart documents: building them from tidy results and reading them back.

Writing side: the five charts of the dashboard as keyed records
``(topic, record_key, record_value)``. Views charts are keyed by window
start as 8 big-endian bytes; the other three have the single key ``all``.

Reading side: the chart topics as a changelog. The newest record per
``(topic, record_key)`` is current, a null value deletes the key, and a
record is drawable only if it has the chart document shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.labels import (
    BRAND_VIEWS,
    CATEGORY_VIEWS,
    DECILE,
    HOURLY_USERS,
    PURCHASE_FREQUENCY,
    SERIES_TITLES,
    SINGLE_CHART_KEY,
    VIEWS_DIMENSIONS,
    VIEWS_TOPICS,
)
from vitrine.functions.barriers import computed_once
from vitrine.functions.records import chart_document, long_key, ordered_values, text_key
from vitrine.operators.purchases import purchase_frequency
from vitrine.operators.spend import decile
from vitrine.operators.users import hourly_users
from vitrine.operators.windows import brand_views, views_by_dimension

RECORD_COLUMNS = ["topic", "record_key", "record_value"]


# ---------------------------------------------------------------- writing


def views_chart_records(top_rows: DataFrame, topic: str | None = None) -> DataFrame:
    """One record per window start from ``([topic,] window_start, rank, label, views)``.

    Give ``topic`` for rows of one chart, or carry a ``topic`` column to build
    several views charts at once. A group holds at most k rows (the top-k cut
    comes first).
    """
    if topic is not None:
        top_rows = top_rows.withColumn("topic", F.lit(topic))
    bars = F.array_sort(F.collect_list(F.struct("rank", "label", "views")))
    charts = top_rows.groupBy("topic", "window_start").agg(bars.alias("bars"))
    titles = F.create_map(*[F.lit(x) for t in VIEWS_TOPICS for x in (t, SERIES_TITLES[t])])
    series = F.coalesce(F.element_at(titles, F.col("topic")), F.col("topic"))
    return charts.select(
        "topic",
        long_key(F.col("window_start")).alias("record_key"),
        chart_document(F.col("topic"), F.col("bars.label"), series, F.col("bars.views")).alias("record_value"),
    )


def single_chart(rows: DataFrame, topic: str, position: Column, label: Column, value: Column) -> DataFrame:
    """``(type, chart_key, labels, series_label, data)`` from a small tidy table.

    ``rows`` has a fixed, small number of rows (24, 4 or 10); an empty input
    gives no chart.
    """
    return rows.agg(
        ordered_values(position, label).alias("labels"),
        ordered_values(position, value.cast("long")).alias("data"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0).select(
        F.lit(topic).alias("type"),
        F.lit(SINGLE_CHART_KEY).alias("chart_key"),
        "labels",
        F.lit(SERIES_TITLES[topic]).alias("series_label"),
        "data",
    )


def hourly_users_chart(events: DataFrame) -> DataFrame:
    rows = hourly_users(events)
    return single_chart(rows, HOURLY_USERS, F.col("hour"), F.col("hour"), F.col("users"))


def purchase_frequency_chart(events: DataFrame) -> DataFrame:
    rows = purchase_frequency(events)
    return single_chart(rows, PURCHASE_FREQUENCY, F.col("position"), F.col("label"), F.col("users"))


def decile_chart(events: DataFrame) -> DataFrame:
    rows = decile(events)
    return single_chart(rows, DECILE, F.col("decile"), F.col("label"), F.col("customers"))


def chart_payload(events: DataFrame) -> DataFrame:
    """The three single-key charts; the decile chart is absent with no customer."""
    return hourly_users_chart(events).unionByName(purchase_frequency_chart(events)).unionByName(
        decile_chart(events)
    )


def single_chart_records(charts: DataFrame) -> DataFrame:
    """Keyed records of ``chart_payload`` rows."""
    return charts.select(
        F.col("type").alias("topic"),
        text_key(F.col("chart_key")).alias("record_key"),
        chart_document(F.col("type"), F.col("labels"), F.col("series_label"), F.col("data")).alias(
            "record_value"
        ),
    )


def keyed_chart_records(events: DataFrame) -> DataFrame:
    """Brand views charts as keyed records of the ``brand_views`` topic."""
    return views_chart_records(brand_views(events), BRAND_VIEWS)


def dashboard(events: DataFrame) -> DataFrame:
    """All five charts from the event archive, as keyed records.

    Both views charts come from one pass over the archive (one scan, one
    chain of shuffles keyed by dimension and value).
    """
    topic = F.when(F.col("dimension") == VIEWS_DIMENSIONS[CATEGORY_VIEWS], F.lit(CATEGORY_VIEWS)).otherwise(
        F.lit(BRAND_VIEWS)
    )
    views = views_by_dimension(events, [VIEWS_DIMENSIONS[t] for t in VIEWS_TOPICS]).withColumn("topic", topic)
    return views_chart_records(views.drop("dimension")).unionByName(single_chart_records(chart_payload(events)))


# ---------------------------------------------------------------- reading


def chart_compaction(changelog: DataFrame) -> DataFrame:
    """Current record per ``(topic, record_key)``; keys whose newest value is null are gone.

    ``max_by`` aggregates partially before the shuffle, so a key updated
    millions of times moves one row per task.
    """
    current = changelog.groupBy("topic", "record_key").agg(
        F.max_by(F.struct("log_offset", "record_value"), F.col("log_offset")).alias("cur")
    )
    return current.where(F.col("cur.record_value").isNotNull()).select(
        "topic", "record_key", F.col("cur.log_offset").alias("log_offset"), F.col("cur.record_value").alias(
            "record_value"
        )
    )


def _with_fields(changelog: DataFrame) -> DataFrame:
    """``changelog`` with what a chart needs of each record in ``fields``, parsed once per record."""
    # As in the message decode: a hash after the value marks where one whole value ends.
    record_value = F.col("record_value")
    marker = F.xxhash64(record_value)
    text = F.concat(F.lit("["), record_value, F.lit(","), marker, F.lit("]"))
    wrapped = F.col("fields")
    is_object = (
        record_value.rlike(r"^[ \t\r\n]*\{")
        & record_value.rlike(r"\}[ \t\r\n]*\z")
        & F.try_variant_get(wrapped, "$[1]", "long").eqNullSafe(marker)
    )
    parsed = computed_once(changelog.withColumn("fields", F.try_parse_json(text)))
    objects = computed_once(parsed.withColumn("fields", F.when(is_object, F.variant_get(wrapped, "$[0]", "variant"))))
    fields = [value.alias(name) for name, value in _chart_fields(F.col("fields")).items()]
    return computed_once(objects.withColumn("fields", F.struct(*fields)))


def _chart_fields(doc: Column) -> dict[str, Column]:
    return {
        "type_kind": F.schema_of_variant(F.try_variant_get(doc, "$.type", "variant")),
        "type": F.try_variant_get(doc, "$.type", "string"),
        "labels_kind": F.schema_of_variant(F.try_variant_get(doc, "$.labels", "variant")),
        "datasets_kind": F.schema_of_variant(F.try_variant_get(doc, "$.datasets", "variant")),
        "labels": F.try_variant_get(doc, "$.labels", "array<string>"),
        "series_kind": F.schema_of_variant(F.try_variant_get(doc, "$.datasets[0].label", "variant")),
        "series": F.try_variant_get(doc, "$.datasets[0].label", "string"),
        "data_kind": F.schema_of_variant(F.try_variant_get(doc, "$.datasets[0].data", "variant")),
        "data": F.try_variant_get(doc, "$.datasets[0].data", "array<bigint>"),
        "second_dataset": F.try_variant_get(doc, "$.datasets[1]", "variant"),
    }


def _is_string_array(kind: Column) -> Column:
    # An empty array has element type VOID; a null element would widen to VARIANT or stay STRING.
    return kind.isin("ARRAY<STRING>", "ARRAY<VOID>")


def _is_integer_array(kind: Column) -> Column:
    return kind.isin("ARRAY<BIGINT>", "ARRAY<INT>", "ARRAY<SMALLINT>", "ARRAY<TINYINT>", "ARRAY<VOID>")


def _no_nulls(arr: Column) -> Column:
    return ~F.exists(arr, lambda x: x.isNull())


VALID, INVALID, DELETED = "valid", "invalid", "deleted"


def _fields_with_status(changelog: DataFrame) -> DataFrame:
    f = F.col("fields")
    key_ok = F.when(
        F.col("topic").isin(*VIEWS_TOPICS), F.length(F.col("record_key")) == 8
    ).otherwise(
        (F.length(F.col("record_key")) > 0)
        & F.coalesce(F.is_valid_utf8(F.col("record_key").cast("string")), F.lit(False))
    )
    shape_ok = (
        (f["type_kind"] == "STRING")
        & (f["type"] == F.col("topic"))
        & _is_string_array(f["labels_kind"])
        & f["datasets_kind"].startswith("ARRAY<OBJECT")
        & f["second_dataset"].isNull()
        & (f["series_kind"] == "STRING")
        & _is_integer_array(f["data_kind"])
        & _no_nulls(f["labels"])
        & _no_nulls(f["data"])
        & (F.size(f["labels"]) == F.size(f["data"]))
    )
    status = (
        F.when(F.col("record_value").isNull(), F.lit(DELETED))
        .when(F.coalesce(shape_ok & key_ok, F.lit(False)), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )
    return computed_once(_with_fields(changelog).withColumn("status", status))


def chart_record_status(changelog: DataFrame) -> DataFrame:
    """Every record with ``status``: valid, invalid (not drawable) or deleted."""
    return _fields_with_status(changelog).drop("fields")


def chart_record_validation(changelog: DataFrame) -> DataFrame:
    """``(log_offset, status)`` of every chart record."""
    return chart_record_status(changelog).select("log_offset", "status")


def invalid_chart_records(changelog: DataFrame) -> DataFrame:
    """Quarantine: records a dashboard cannot draw, with their offsets."""
    return chart_record_status(changelog).where(F.col("status") == INVALID).drop("status")


def chart_series_rows(changelog: DataFrame) -> DataFrame:
    """Tidy ``(topic, record_key, position, label, value, series)`` of current valid charts.

    An invalid current record gives no rows; older records are not used.
    """
    current = _fields_with_status(chart_compaction(changelog)).where(F.col("status") == VALID)
    f = F.col("fields")
    pairs = F.arrays_zip(f["labels"].alias("label"), f["data"].alias("value"))
    return current.select(
        "topic", "record_key", f["series"].alias("series"), F.posexplode(pairs).alias("position", "lv")
    ).select(
        "topic",
        "record_key",
        F.col("position").cast("int").alias("position"),
        F.col("lv.label").alias("label"),
        F.col("lv.value").cast("long").alias("value"),
        "series",
    )


# Reference SQL (DuckDB) for reading the chart topics.
CHART_COMPACTION_SQL = """
SELECT topic, record_key, log_offset, record_value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, record_key ORDER BY log_offset DESC) AS newest
  FROM chart_changelog)
WHERE newest = 1 AND record_value IS NOT NULL
"""
_INT_TYPES = "('BIGINT', 'UBIGINT')"
CHART_RECORD_VALIDATION_SQL = f"""
WITH c AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(record_value), false) THEN json_type(record_value) = 'OBJECT' ELSE false END AS is_obj
  FROM chart_changelog),
j AS (SELECT *, CASE WHEN is_obj THEN record_value END AS doc FROM c),
d AS (
  SELECT *,
    is_obj
    AND coalesce(json_type(doc, '$.type') = 'VARCHAR'
                 AND json_extract_string(doc, '$.type') = topic, false)
    AND coalesce(json_type(doc, '$.labels') = 'ARRAY', false)
    AND coalesce(list_bool_and(list_transform(json_type(doc, '$.labels[*]'), lambda x: x = 'VARCHAR')), true)
    AND coalesce(json_type(doc, '$.datasets') = 'ARRAY'
                 AND json_array_length(doc, '$.datasets') = 1
                 AND json_type(doc, '$.datasets[0]') = 'OBJECT'
                 AND json_type(doc, '$.datasets[0].label') = 'VARCHAR'
                 AND json_type(doc, '$.datasets[0].data') = 'ARRAY', false)
    AND coalesce(list_bool_and(list_transform(
          json_extract(doc, '$.datasets[0].data[*]'),
          lambda x: json_type(x) IN {_INT_TYPES} AND (json_type(x) = 'BIGINT' OR TRY_CAST(x AS UBIGINT) <= 9223372036854775807))), true)
    AND coalesce(json_array_length(doc, '$.labels')
                 = json_array_length(doc, '$.datasets[0].data'), false) AS shape_ok,
    CASE WHEN topic IN ('category_views', 'brand_views') THEN octet_length(record_key) = 8
         ELSE octet_length(record_key) > 0 AND try(decode(record_key)) IS NOT NULL END AS key_ok
  FROM j)
SELECT log_offset,
       CASE WHEN record_value IS NULL THEN 'deleted'
            WHEN is_obj AND shape_ok AND key_ok THEN 'valid' ELSE 'invalid' END AS status
FROM d
"""
CHART_SERIES_ROWS_SQL = f"""
WITH cur AS ({CHART_COMPACTION_SQL}),
ok AS (SELECT cur.* FROM cur JOIN ({CHART_RECORD_VALIDATION_SQL}) v USING (log_offset) WHERE v.status = 'valid')
SELECT topic, record_key, (i - 1)::INTEGER AS position,
       json_extract_string(record_value, '$.labels[' || (i - 1) || ']') AS label,
       json_extract(record_value, '$.datasets[0].data[' || (i - 1) || ']')::BIGINT AS value,
       json_extract_string(record_value, '$.datasets[0].label') AS series
FROM ok, generate_series(1, json_array_length(record_value, '$.labels')::BIGINT) AS g(i)
"""
CHART_QUARANTINE_SQL = f"""
SELECT c.log_offset, c.topic, c.record_key, c.record_value, c.publish_time
FROM chart_changelog c JOIN ({CHART_RECORD_VALIDATION_SQL}) v USING (log_offset)
WHERE v.status = 'invalid'
"""
