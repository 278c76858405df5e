"""DuckDB SQL fragments shared by the reference SQL of the reports.

Each reference query is plain SQL over the source tables registered as views
under their own names; these fragments give the as-of date and cutoffs.
"""

from __future__ import annotations

# Local New York date of data_updated_at: zoned text is shifted, zone-less text kept.
LOCAL_AS_OF_DATE_SQL = r"""CASE
    WHEN regexp_matches(data_updated_at, '(Z|[+-]\d{2}:?\d{2})$')
    THEN CAST(timezone('America/New_York', TRY_CAST(data_updated_at AS TIMESTAMPTZ)) AS DATE)
    ELSE CAST(TRY_CAST(data_updated_at AS TIMESTAMP) AS DATE)
END"""


def fiscal_cutoff_cte(dataset: str) -> str:
    """CTE ``cutoff(d, fy, cy)``: as-of date, last complete fiscal and calendar year."""
    return f"""as_of_day AS (
    SELECT {LOCAL_AS_OF_DATE_SQL} AS d FROM dataset_metadata WHERE dataset = '{dataset}'
),
cutoff AS (
    SELECT d,
           CASE WHEN d > make_date(year(d), 6, 30) THEN year(d) ELSE year(d) - 1 END AS fy,
           year(d) - 1 AS cy
    FROM as_of_day
)"""


# Month label pieces of tonnage_monthly.month ("YYYY / M" or "YYYY / MM").
MONTH_YEAR_SQL = r"TRY_CAST(regexp_extract(month, '^\s*(\d{4})\s*/\s*(\d{1,2})\s*$', 1) AS INTEGER)"
MONTH_NUMBER_SQL = r"TRY_CAST(regexp_extract(month, '^\s*(\d{4})\s*/\s*(\d{1,2})\s*$', 2) AS INTEGER)"

# A plain decimal or scientific number after trimming spaces.
PLAIN_NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def plain_number_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({column}), {PLAIN_NUMBER_SQL}) "
        f"THEN TRY_CAST(trim({column}) AS DOUBLE) END"
    )
