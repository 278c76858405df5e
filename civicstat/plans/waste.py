"""Waste diversion reports over monthly refuse and recycling tonnage.

The diversion rate is the share of collected tons that went to organics,
paper and metal/glass/plastic recycling rather than refuse, computed after
summing over a group (a ratio of sums, never a mean of ratios). Fiscal years
end on 30 June; only complete fiscal years before the table's as-of date
are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.periods import fiscal_year_of_month, month_label_month, month_label_year
from civicstat.operators.quality import Rule
from civicstat.plans.asof_sql import MONTH_NUMBER_SQL, MONTH_YEAR_SQL, fiscal_cutoff_cte
from civicstat.sources.tables import SourceTables, last_complete_fiscal_year

DATASET = "tonnage_monthly"
FIRST_FISCAL_YEAR = 2017

# The five organics streams of the tonnage table.
ORGANICS_COLUMNS = (
    "resorganicstons",
    "schoolorganictons",
    "leavesorganictons",
    "xmastreetons",
    "otherorganicstons",
)
REFUSE = "refusetonscollected"
PAPER = "papertonscollected"
MGP = "mgptonscollected"


def _tons(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def organics_tons() -> Column:
    total = _tons(ORGANICS_COLUMNS[0])
    for name in ORGANICS_COLUMNS[1:]:
        total = total + _tons(name)
    return total


def with_streams(tonnage: DataFrame) -> DataFrame:
    """Add fiscal year, month start and per-row stream tons (missing tons as 0).

    The month label is parsed once into year and month columns and the
    period columns are derived from those, so each row runs the pattern
    match once.
    """
    parts = tonnage.withColumns(
        {"_y": month_label_year("month"), "_m": month_label_month("month")}
    )
    y, m = F.col("_y"), F.col("_m")
    return parts.withColumns(
        {
            "fy": F.when(m.isNotNull(), fiscal_year_of_month(y, m)),
            "month_start": F.when(y.isNotNull() & m.isNotNull(), F.make_date(y, m, F.lit(1))),
            "organics": organics_tons(),
            "paper": _tons(PAPER),
            "mgp": _tons(MGP),
            "refuse": _tons(REFUSE),
        }
    ).drop("_y", "_m")


def complete_fiscal_years(tonnage: DataFrame, metadata: DataFrame, first_fy: int | None) -> DataFrame:
    """Rows of complete fiscal years from ``first_fy`` (if given) up to the cutoff."""
    cutoff = last_complete_fiscal_year(metadata, DATASET)
    tons = with_streams(tonnage)
    cond = F.col("fy") <= cutoff
    if first_fy is not None:
        cond = (F.col("fy") >= first_fy) & cond
    return tons.where(cond)


def diversion_rate(tons: DataFrame, keys: list[str]) -> DataFrame:
    """Ratio of summed diverted tons to summed collected tons per group."""
    diverted = F.col("organics") + F.col("paper") + F.col("mgp")
    sums = tons.groupBy(*keys).agg(
        F.sum(diverted).alias("diverted"), F.sum(F.col("refuse")).alias("refuse")
    )
    rate = F.try_divide(F.col("diverted"), F.col("diverted") + F.col("refuse"))
    return sums.select(*keys, rate.cast("double").alias("diversion_rate"))


DIVERSION_RATE_RULES = (Rule("rate_strictly_between_0_1", "diversion_rate", 0, 1, strict=True),)


def diversion_rate_by_borough(tonnage: DataFrame, metadata: DataFrame,
                              first_fy: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """Diversion rate per fiscal year and borough (borough text as written)."""
    tons = complete_fiscal_years(tonnage, metadata, first_fy)
    return diversion_rate(tons, ["fy", "borough"])


def diversion_rate_by_district(tonnage: DataFrame, metadata: DataFrame,
                               first_fy: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """Diversion rate per fiscal year and collection district."""
    tons = complete_fiscal_years(tonnage, metadata, first_fy)
    return diversion_rate(tons, ["fy", "district_key"])


def diversion_rate_citywide(tonnage: DataFrame, metadata: DataFrame,
                            first_fy: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """Diversion rate per fiscal year over every row, whatever its borough."""
    tons = complete_fiscal_years(tonnage, metadata, first_fy)
    return diversion_rate(tons, ["fy"])


def diversion_rate_monthly(tonnage: DataFrame, metadata: DataFrame) -> DataFrame:
    """Diversion rate per month and borough through the last complete fiscal year."""
    tons = complete_fiscal_years(tonnage, metadata, None)
    return diversion_rate(tons, ["month_start", "borough"])


STREAMS = ("refuse", "paper", "mgp", "organics")


def tonnage_stream_shares(tonnage: DataFrame, metadata: DataFrame,
                          first_fy: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """Tons per fiscal year, borough and stream, with each stream's share of the total."""
    tons = complete_fiscal_years(tonnage, metadata, first_fy)
    sums = tons.groupBy("fy", "borough").agg(*[F.sum(s).alias(s) for s in STREAMS])
    total = sum((F.col(s) for s in STREAMS[1:]), F.col(STREAMS[0]))
    long = sums.withColumn("_total", total).unpivot(
        ["fy", "borough", "_total"], list(STREAMS), "stream", "tons"
    )
    return long.select(
        "fy",
        "borough",
        "stream",
        F.col("tons").cast("double").alias("tons"),
        F.try_divide(F.col("tons"), F.col("_total")).cast("double").alias("share"),
    )


def diversion_rate_trend_by_borough(tonnage: DataFrame, metadata: DataFrame,
                                    first_fy: int = FIRST_FISCAL_YEAR) -> DataFrame:
    """Each borough's diversion rate in its first and last reported complete fiscal year.

    ``change`` is the difference in rate (a fraction, so 0.02 is two
    percentage points). Built on the yearly borough rates, a few rows per
    borough.
    """
    rates = diversion_rate_by_borough(tonnage, metadata, first_fy)
    per_borough = rates.groupBy("borough").agg(
        F.min("fy").alias("first_fy"),
        F.max("fy").alias("last_fy"),
        F.min_by("diversion_rate", "fy").alias("first_rate"),
        F.max_by("diversion_rate", "fy").alias("last_rate"),
    )
    return per_borough.withColumn("change", (F.col("last_rate") - F.col("first_rate")).cast("double"))


def tonnage_month_coverage(tonnage: DataFrame, metadata: DataFrame) -> DataFrame:
    """Months reported per fiscal year and district; both month spellings count once."""
    tons = complete_fiscal_years(tonnage, metadata, None)
    counts = tons.groupBy("fy", "district_key").agg(
        F.count_distinct("month_start").alias("months_reported"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return counts.withColumn("complete", F.col("months_reported") == 12)


# -- entry points over a folder of landed tables ---------------------------------

def diversion_rate_by_borough_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return diversion_rate_by_borough(t.tonnage_monthly, t.dataset_metadata)


def diversion_rate_by_district_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return diversion_rate_by_district(t.tonnage_monthly, t.dataset_metadata)


def diversion_rate_citywide_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return diversion_rate_citywide(t.tonnage_monthly, t.dataset_metadata)


def diversion_rate_monthly_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return diversion_rate_monthly(t.tonnage_monthly, t.dataset_metadata)


def tonnage_stream_shares_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return tonnage_stream_shares(t.tonnage_monthly, t.dataset_metadata)


def diversion_rate_trend_by_borough_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return diversion_rate_trend_by_borough(t.tonnage_monthly, t.dataset_metadata)


def tonnage_month_coverage_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return tonnage_month_coverage(t.tonnage_monthly, t.dataset_metadata)


# -- reference SQL (DuckDB) --------------------------------------------------------

LAST_FISCAL_YEAR_SQL = f"WITH {fiscal_cutoff_cte(DATASET)} SELECT fy FROM cutoff"

_TONNAGE_ROWS_SQL = f"""{fiscal_cutoff_cte(DATASET)},
parsed AS (
    SELECT *, {MONTH_YEAR_SQL} AS y,
           CASE WHEN {MONTH_NUMBER_SQL} BETWEEN 1 AND 12 THEN {MONTH_NUMBER_SQL} END AS m
    FROM tonnage_monthly
),
tons AS (
    SELECT borough, district_key, y, m,
           CASE WHEN m IS NOT NULL THEN y + CASE WHEN m > 6 THEN 1 ELSE 0 END END AS fy,
           CASE WHEN m IS NOT NULL THEN make_date(y, m, 1) END AS month_start,
           coalesce(resorganicstons, 0) + coalesce(schoolorganictons, 0)
             + coalesce(leavesorganictons, 0) + coalesce(xmastreetons, 0)
             + coalesce(otherorganicstons, 0) AS organics,
           coalesce(papertonscollected, 0) AS paper,
           coalesce(mgptonscollected, 0) AS mgp,
           coalesce(refusetonscollected, 0) AS refuse
    FROM parsed
)"""


def _rate_sql(select_keys: str, group_keys: str, where: str) -> str:
    return f"""WITH {_TONNAGE_ROWS_SQL}
SELECT {select_keys},
       CASE WHEN sum(organics + paper + mgp + refuse) = 0 THEN NULL
            ELSE sum(organics + paper + mgp) / sum(organics + paper + mgp + refuse) END
         AS diversion_rate
FROM tons, cutoff
WHERE {where}
GROUP BY {group_keys}"""


_FROM_2017 = "tons.fy >= 2017 AND tons.fy <= cutoff.fy"

DIVERSION_RATE_BY_BOROUGH_SQL = _rate_sql(
    "CAST(tons.fy AS INTEGER) AS fy, borough", "tons.fy, borough", _FROM_2017
)
DIVERSION_RATE_BY_DISTRICT_SQL = _rate_sql(
    "CAST(tons.fy AS INTEGER) AS fy, district_key", "tons.fy, district_key", _FROM_2017
)
DIVERSION_RATE_CITYWIDE_SQL = _rate_sql("CAST(tons.fy AS INTEGER) AS fy", "tons.fy", _FROM_2017)
DIVERSION_RATE_MONTHLY_SQL = _rate_sql(
    "month_start, borough", "month_start, borough", "tons.fy <= cutoff.fy"
)

TONNAGE_STREAM_SHARES_SQL = f"""WITH {_TONNAGE_ROWS_SQL},
sums AS (
    SELECT tons.fy, borough, sum(refuse) AS refuse, sum(paper) AS paper,
           sum(mgp) AS mgp, sum(organics) AS organics
    FROM tons, cutoff
    WHERE tons.fy >= 2017 AND tons.fy <= cutoff.fy
    GROUP BY tons.fy, borough
),
long AS (
    SELECT fy, borough, 'refuse' AS stream, refuse AS tons, refuse + paper + mgp + organics AS total FROM sums
    UNION ALL
    SELECT fy, borough, 'paper', paper, refuse + paper + mgp + organics FROM sums
    UNION ALL
    SELECT fy, borough, 'mgp', mgp, refuse + paper + mgp + organics FROM sums
    UNION ALL
    SELECT fy, borough, 'organics', organics, refuse + paper + mgp + organics FROM sums
)
SELECT CAST(fy AS INTEGER) AS fy, borough, stream, tons,
       CASE WHEN total = 0 THEN NULL ELSE tons / total END AS share
FROM long"""

TONNAGE_MONTH_COVERAGE_SQL = f"""WITH {_TONNAGE_ROWS_SQL}
SELECT CAST(tons.fy AS INTEGER) AS fy, district_key,
       count(DISTINCT month_start) AS months_reported,
       count(*) AS n_rows,
       count(DISTINCT month_start) = 12 AS complete
FROM tons, cutoff
WHERE tons.fy <= cutoff.fy
GROUP BY tons.fy, district_key"""

DIVERSION_RATE_TREND_BY_BOROUGH_SQL = f"""WITH rates AS ({DIVERSION_RATE_BY_BOROUGH_SQL}),
per_borough AS (
    SELECT borough, min(fy) AS first_fy, max(fy) AS last_fy,
           arg_min(diversion_rate, fy) AS first_rate, arg_max(diversion_rate, fy) AS last_rate
    FROM rates GROUP BY borough
)
SELECT *, last_rate - first_rate AS change FROM per_borough"""
