"""Chart documents and record keys as published on the chart topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chart_document(chart_type: Column, labels: Column, series_label: Column, data: Column) -> Column:
    """``{"type", "labels", "datasets": [{"label", "data"}]}`` as JSON text."""
    return F.to_json(
        F.struct(
            chart_type.alias("type"),
            labels.alias("labels"),
            F.array(F.struct(series_label.alias("label"), data.alias("data"))).alias("datasets"),
        )
    )


def long_key(value: Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement (the views record key)."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def long_from_key(key: Column) -> Column:
    """Inverse of ``long_key`` for 8-byte keys."""
    return F.conv(F.hex(key), 16, -10).cast("long")


def text_key(value: Column) -> Column:
    """A text key as UTF-8 bytes."""
    return F.encode(value, "UTF-8")


def ordered_values(position: Column, value: Column) -> Column:
    """Aggregate: the values of a group as an array ordered by position."""
    pairs = F.array_sort(F.collect_list(F.struct(position.alias("p"), value.alias("v"))))
    return F.transform(pairs, lambda x: x["v"])
