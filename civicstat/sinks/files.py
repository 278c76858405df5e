"""CSV and GeoJSON writers for published report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_decimals(df: DataFrame) -> DataFrame:
    """Doubles that would print in scientific notation become plain decimal text."""
    def plain(c: str):
        text = F.col(f"`{c}`").cast("string")
        digits = F.col(f"`{c}`").try_cast("decimal(38,16)").cast("string")
        short = F.regexp_replace(digits, r"\.?0+$", "")
        return F.when(text.contains("E") & digits.isNotNull(), short).otherwise(text).alias(c)

    return df.select(*[plain(c) if kind in ("double", "float") else F.col(f"`{c}`")
                       for c, kind in df.dtypes])


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = (), single_file: bool = True) -> None:
    """Write a CSV folder with a header row, keys first and rows sorted.

    Summaries are small, so by default they are sorted and written as one
    part file; large tables keep their partitioning.
    """
    out = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by]) if sort_by else df
    if single_file:
        out = out.coalesce(1)
    out = plain_decimals(out)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )


def geojson_features(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature text per row: the geometry plus every other column as properties."""
    props = [c for c in df.columns if c != geometry]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col(geometry).alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Write a point layer as newline-delimited GeoJSON features (EPSG:4326).

    Each task writes its own part file, so the layer is never gathered into
    one task however large it grows.
    """
    geojson_features(df, geometry).write.mode("errorifexists").text(path)


def write_csv_by_group(df: DataFrame, path: str, group: str, sort_by: Sequence[str] = ()) -> None:
    """Write one CSV folder per value of ``group`` (``path/<group>=<value>/``) in a single job.

    Rows are range-partitioned on the group and sort keys, so a group with
    most of the rows is written by many tasks whose files, in part order,
    are sorted; the group column itself lives in the folder name.
    """
    keys = [group, *sort_by]
    out = plain_decimals(df.repartitionByRange(*keys).sortWithinPartitions(*keys))
    (
        out.write.mode("errorifexists")
        .partitionBy(group)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )
