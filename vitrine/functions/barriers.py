"""Keeping expensive per-row work from being repeated by the optimizer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with later filters kept above its projections.

    Catalyst pushes a filter below the projections that define its columns,
    substituting their expressions; for a column derived from a JSON parse
    that repeats the parse inside the filter for every reference. Filters
    on a generator's output stay above it, so emitting each row through a
    one-element ``inline`` makes every projection run once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
