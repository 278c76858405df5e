"""Wide-to-long reshaping and year columns discovered from a schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Emission year columns: cy_YYYY_tco2e_100_yr_gwp, or the older spelling cy_YYYY_tco2e.
YEAR_COLUMN = re.compile(r"^cy_(\d{4})_tco2e(_100_yr_gwp)?$")
PREFERRED_SUFFIX = "_100_yr_gwp"


def year_columns(schema: T.StructType, pattern: re.Pattern = YEAR_COLUMN,
                 preferred_suffix: str = PREFERRED_SUFFIX) -> dict[int, str]:
    """Map year -> column name from whole column names, one column per year.

    When a year has both spellings, the one ending in ``preferred_suffix``
    wins. Only the schema is read.
    """
    found: dict[int, str] = {}
    for field in schema.fields:
        m = pattern.match(field.name)
        if not m:
            continue
        year = int(m.group(1))
        if year not in found or field.name.endswith(preferred_suffix):
            found[year] = field.name
    return dict(sorted(found.items()))


def latest_year_column(schema: T.StructType) -> tuple[int, str]:
    """The year column with the greatest year, as (year, name)."""
    cols = year_columns(schema)
    if not cols:
        raise ValueError("no year columns in schema")
    year = max(cols)
    return year, cols[year]


def sum_columns_to_rows(df: DataFrame, keys: Sequence[str], columns: dict[int, str],
                        year_name: str = "year", value_name: str = "total") -> DataFrame:
    """Sum each year column per key, then turn the sums into (year, key..., total) rows.

    Summing before unpivoting moves one row per key through the shuffle
    instead of one row per key and year.
    """
    aliases = {year: f"_y{year}" for year in columns}
    sums = df.groupBy(*keys).agg(
        *[F.sum(F.col(name).cast("double")).alias(aliases[year]) for year, name in columns.items()]
    )
    long = sums.unpivot(list(keys), list(aliases.values()), "_year_col", value_name)
    return long.select(
        F.regexp_extract("_year_col", r"_y(\d+)", 1).cast("int").alias(year_name),
        *keys,
        F.col(value_name).cast("double"),
    )


def columns_to_rows(df: DataFrame, ids: Sequence[str], columns: dict[str, str],
                    name_col: str, value_col: str) -> DataFrame:
    """Unpivot ``columns`` (source column -> label) into (ids..., name, value) rows; NULLs kept."""
    renamed = df.select(*ids, *[F.col(src).alias(label) for src, label in columns.items()])
    return renamed.unpivot(list(ids), list(columns.values()), name_col, value_col)
