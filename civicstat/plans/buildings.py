"""ENERGY STAR building score reports.

Each property may submit several times a year. A property's score for a
year is its best submission: the greatest numeric score, with text that is
not a number ranking lowest. Scores are graded A (85+), B (70+), C (55+),
D (0+) and 'na' otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.columns import grade, plain_number
from civicstat.functions.geo import point
from civicstat.operators.hierarchies import below_marked, cut_circles
from civicstat.operators.joins import written_table
from civicstat.operators.measures import best_row_per_key, change_ratio, counts_and_proportions
from civicstat.operators.quality import Rule
from civicstat.plans.asof_sql import fiscal_cutoff_cte, plain_number_sql
from civicstat.sources.tables import SourceTables, as_of_date

DATASET = "building_benchmarks"
NOT_AVAILABLE = "Not Available"
LARGEST_GRADE_COUNT = 50_000

# Source columns of the published point layer.
PUBLISHED = ("energy_star_score", "address_1", "city", "largest_property_use_type", "latitude", "longitude")


def scored_rows(benchmarks: DataFrame) -> DataFrame:
    """Submissions with a score (not NULL, not 'Not Available'), with number and grade."""
    rows = benchmarks.where(
        F.col("energy_star_score").isNotNull() & (F.col("energy_star_score") != NOT_AVAILABLE)
    )
    number = plain_number("energy_star_score")
    return rows.withColumns({"_score": number, "Energy_Rating": grade(number)})


def newest_year(benchmarks: DataFrame) -> DataFrame:
    """Rows of the newest report year of the whole table."""
    latest = benchmarks.agg(F.max("report_year")).scalar()
    return benchmarks.where(F.col("report_year") == latest)


def best_submission(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the greatest numeric score; non-numbers rank lowest.

    Of equal scores the latest submission stands, then the first by every
    published column, so reruns publish the same rows.
    """
    ties = [F.col(c) for c in PUBLISHED if c in scored.columns]
    if "generation_date" in scored.columns:
        ties.insert(0, F.col("generation_date").desc_nulls_last())
    return best_row_per_key(scored, keys, [F.col("_score").desc_nulls_last(), *ties])


def building_score_points(benchmarks: DataFrame) -> DataFrame:
    """Best score, grade and point geometry per property in the newest report year."""
    best = best_submission(scored_rows(newest_year(benchmarks)), ["property_id"])
    return best.select(
        "property_id",
        F.col("energy_star_score").alias("ENERGY_STAR_Score"),
        "Energy_Rating",
        F.col("address_1").alias("Address"),
        F.col("city").alias("City"),
        F.col("largest_property_use_type").alias("Largest_Property_Use_Type"),
        "latitude",
        "longitude",
        point("longitude", "latitude").alias("geometry"),
    )


def building_grade_shares(benchmarks: DataFrame) -> DataFrame:
    """Count and proportion of properties per grade in the newest year."""
    points = building_score_points(benchmarks)
    return counts_and_proportions(points, ["Energy_Rating"])


def building_grade_shares_by_use_type(benchmarks: DataFrame) -> DataFrame:
    """Grade counts and proportions within each property use type, newest year."""
    points = building_score_points(benchmarks)
    return counts_and_proportions(
        points, ["Largest_Property_Use_Type", "Energy_Rating"], within=["Largest_Property_Use_Type"]
    )


def building_grade_shares_by_year(benchmarks: DataFrame) -> DataFrame:
    """Grade counts and proportions for every report year, one best row per property and year."""
    best = best_submission(scored_rows(benchmarks), ["report_year", "property_id"])
    return counts_and_proportions(best, ["report_year", "Energy_Rating"], within=["report_year"])


def building_score_order_differences(benchmarks: DataFrame) -> DataFrame:
    """Properties whose best newest-year score changes when scores are ordered as text."""
    scored = scored_rows(newest_year(benchmarks))
    per_property = scored.groupBy("property_id").agg(
        F.max_by(
            F.col("energy_star_score"),
            F.struct(F.col("_score").isNotNull(), F.col("_score"), F.col("energy_star_score")),
        ).alias("best_by_number"),
        F.max("energy_star_score").alias("best_by_text"),
    )
    n_num = plain_number("best_by_number")
    n_text = plain_number("best_by_text")
    out = per_property.select(
        "property_id",
        "best_by_number",
        "best_by_text",
        grade(n_num).alias("grade_by_number"),
        grade(n_text).alias("grade_by_text"),
        n_num.alias("_n_num"),
        n_text.alias("_n_text"),
    )
    differs = ~F.col("_n_num").eqNullSafe(F.col("_n_text")) | (
        F.col("grade_by_number") != F.col("grade_by_text")
    )
    return out.where(differs).drop("_n_num", "_n_text")


def latest_submissions(benchmarks: DataFrame) -> DataFrame:
    """Newest report year, one row per property: its most recent submission.

    Ties on submission time go to the larger emissions, then floor area,
    then use type, so the choice is repeatable.
    """
    rows = newest_year(benchmarks).withColumn("_ghg", plain_number("total_ghg_emissions"))
    return best_row_per_key(
        rows,
        ["property_id"],
        [
            F.col("generation_date").desc_nulls_last(),
            F.col("_ghg").desc_nulls_last(),
            F.col("property_gfa").desc_nulls_last(),
            F.col("largest_property_use_type").desc_nulls_last(),
        ],
    )


def building_ghg_intensity_by_use_type(benchmarks: DataFrame) -> DataFrame:
    """Reported emissions per square foot by property use type, newest report year.

    Intensity is a ratio of sums over the properties that report a numeric
    emissions total and a positive floor area (kg CO2e per square foot).
    """
    latest = latest_submissions(benchmarks)
    reporting = F.col("_ghg").isNotNull() & (F.col("property_gfa") > 0)
    sums = latest.groupBy(F.col("largest_property_use_type").alias("Largest_Property_Use_Type")).agg(
        F.count(F.lit(1)).alias("n_properties"),
        F.count_if(reporting).alias("n_reporting"),
        F.sum(F.when(reporting, F.col("_ghg"))).alias("total_ghg_tco2e"),
        F.sum(F.when(reporting, F.col("property_gfa"))).alias("total_gfa_sqft"),
    )
    intensity = F.try_divide(F.col("total_ghg_tco2e") * 1000.0, F.col("total_gfa_sqft"))
    return sums.withColumn("kg_co2e_per_sqft", intensity.cast("double"))


def submitted_in_time(benchmarks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Rows with a property that aren't dated after the extract's as-of date."""
    late = F.to_date("generation_date") > as_of_date(metadata, DATASET)
    return benchmarks.where(F.col("property_id").isNotNull() & ~F.coalesce(late, F.lit(False)))


def emissions_like_for_like(benchmarks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Yearly change in emissions per use type, over properties that reported in both years.

    A property's most recent submission stands for its year; ties go to the
    larger emissions, then floor area, then use type. Submissions dated after
    the extract's as-of date are left out, and so are rows without a property.
    The use type is that of the later year.
    """
    rows = submitted_in_time(benchmarks, metadata)
    # The greatest struct is the standing row: nulls rank lowest in every field.
    standing = rows.groupBy("property_id", "report_year").agg(F.max(F.struct(
        "generation_date", plain_number("total_ghg_emissions").alias("tons"), "property_gfa",
        "largest_property_use_type")).alias("row"))
    years = Window.partitionBy("property_id").orderBy("report_year")
    before = F.when(F.lag("report_year").over(years) == F.col("report_year") - 1,
                    F.lag("row.tons").over(years))
    pairs = standing.select("report_year", "row.largest_property_use_type", "row.tons",
                            before.alias("before")).where("tons is not null and before is not null")
    sums = pairs.groupBy("report_year", "largest_property_use_type").agg(
        F.count(F.lit(1)).alias("properties"), F.sum("before").alias("previous_tons"),
        F.sum("tons").alias("current_tons"))
    return sums.withColumn("change", change_ratio(F.col("current_tons"), F.col("previous_tons")))


def emissions_counted_once(benchmarks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Emissions per year as reported, and without buildings that a parent's report includes.

    A campus reports as a parent property, its buildings often once more. A
    property with emissions counts only if no property above it has any in the
    same year. Its most recent submission stands for the year; ties go to the
    larger emissions, then the greater parent text. A parent without a
    submission that year is none, and a circle of parents starts at its
    smallest id.
    """
    year = ["report_year"]
    standing = written_table(
        submitted_in_time(benchmarks, metadata).groupBy("report_year", F.col("property_id").alias("id"))
        .agg(F.max(F.struct("generation_date", plain_number("total_ghg_emissions").alias("tons"),
                            "parent_property_id")).alias("row"))
        .select("report_year", "id", "row.tons",
                F.when(F.trim("row.parent_property_id").rlike("^[0-9]+$"),
                       F.trim("row.parent_property_id").try_cast("long")).alias("parent")),
        "standing-submissions")
    reports = standing.select("report_year", F.col("id").alias("parent"),
                              F.col("tons").isNotNull().alias("marked"))
    parents = written_table(
        standing.where("parent <> id").drop("tons").join(reports, [*year, "parent"]), "parents")
    included = below_marked(cut_circles(parents, year), year).withColumn("included", F.lit(True))
    counted = F.col("included").isNull()
    return standing.where("tons is not null").join(included, [*year, "id"], "left").groupBy(*year).agg(
        F.count(F.lit(1)).alias("properties"), F.count_if(counted).alias("properties_counted"),
        F.sum("tons").alias("reported_tons"), F.sum(F.when(counted, F.col("tons"))).alias("counted_tons"))


def building_energy_use_intensity_by_use_type(benchmarks: DataFrame) -> DataFrame:
    """Floor-area-weighted site energy use intensity by property use type, newest report year.

    Uses each property's most recent submission; properties count when their
    site EUI text is a number and their floor area is positive. The weighted
    mean is sum(EUI x area) / sum(area), i.e. total site energy over total
    floor area (kBtu per square foot).
    """
    latest = latest_submissions(benchmarks).withColumn("_eui", plain_number("site_eui"))
    reporting = F.col("_eui").isNotNull() & (F.col("property_gfa") > 0)
    sums = latest.groupBy(F.col("largest_property_use_type").alias("Largest_Property_Use_Type")).agg(
        F.count(F.lit(1)).alias("n_properties"),
        F.count_if(reporting).alias("n_reporting"),
        F.sum(F.when(reporting, F.col("_eui") * F.col("property_gfa"))).alias("_energy"),
        F.sum(F.when(reporting, F.col("property_gfa"))).alias("total_gfa_sqft"),
    )
    weighted = F.try_divide(F.col("_energy"), F.col("total_gfa_sqft")).cast("double")
    return sums.select("Largest_Property_Use_Type", "n_properties", "n_reporting", "total_gfa_sqft",
                       weighted.alias("weighted_site_eui"))


GRADE_SHARES_RULES = (
    Rule("grade_count_at_least_0", "count", low=0),
    Rule("largest_grade_count_below_50000", "count", high=LARGEST_GRADE_COUNT, largest=True),
)


# -- entry points over a folder of landed tables ---------------------------------

def building_score_points_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_score_points(SourceTables(spark, base_dir).building_benchmarks)


def building_grade_shares_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_grade_shares(SourceTables(spark, base_dir).building_benchmarks)


def building_grade_shares_by_use_type_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_grade_shares_by_use_type(SourceTables(spark, base_dir).building_benchmarks)


def building_grade_shares_by_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_grade_shares_by_year(SourceTables(spark, base_dir).building_benchmarks)


def building_ghg_intensity_by_use_type_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_ghg_intensity_by_use_type(SourceTables(spark, base_dir).building_benchmarks)


def emissions_like_for_like_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return emissions_like_for_like(t.building_benchmarks, t.dataset_metadata)


def emissions_counted_once_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return emissions_counted_once(t.building_benchmarks, t.dataset_metadata)


def building_energy_use_intensity_by_use_type_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_energy_use_intensity_by_use_type(SourceTables(spark, base_dir).building_benchmarks)


def building_score_order_differences_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_score_order_differences(SourceTables(spark, base_dir).building_benchmarks)


# -- reference SQL (DuckDB) --------------------------------------------------------

def _grade_sql(number: str) -> str:
    return (
        f"CASE WHEN {number} >= 85 THEN 'A' WHEN {number} >= 70 THEN 'B' "
        f"WHEN {number} >= 55 THEN 'C' WHEN {number} >= 0 THEN 'D' ELSE 'na' END"
    )


_SCORED_SQL = f"""scored AS (
    SELECT *, {plain_number_sql('energy_star_score')} AS num
    FROM building_benchmarks
    WHERE energy_star_score IS NOT NULL AND energy_star_score <> 'Not Available'
),
graded AS (SELECT *, {_grade_sql('num')} AS Energy_Rating FROM scored)"""

_NEWEST_SQL = "report_year = (SELECT max(report_year) FROM building_benchmarks)"

# Shares depend only on the grade of the best row, which the greatest number decides.
_BEST_GRADE_SQL = f"""WITH {_SCORED_SQL},
best AS (
    SELECT report_year, property_id,
           {_grade_sql('max(num)')} AS Energy_Rating
    FROM graded
    GROUP BY report_year, property_id
)"""

BUILDING_GRADE_SHARES_SQL = f"""{_BEST_GRADE_SQL}
SELECT Energy_Rating, count(*) AS count, count(*) / sum(count(*)) OVER () AS proportion
FROM best WHERE {_NEWEST_SQL}
GROUP BY Energy_Rating"""

BUILDING_GRADE_SHARES_BY_YEAR_SQL = f"""{_BEST_GRADE_SQL}
SELECT CAST(report_year AS INTEGER) AS report_year, Energy_Rating, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY report_year) AS proportion
FROM best
GROUP BY report_year, Energy_Rating"""

BUILDING_SCORE_ORDER_DIFFERENCES_SQL = f"""WITH {_SCORED_SQL},
per_property AS (
    SELECT property_id,
           arg_max(energy_star_score, (num IS NOT NULL, coalesce(num, 0), energy_star_score)) AS best_by_number,
           max(energy_star_score) AS best_by_text
    FROM graded WHERE {_NEWEST_SQL}
    GROUP BY property_id
),
numbered AS (
    SELECT *, {plain_number_sql('best_by_number')} AS n_num,
              {plain_number_sql('best_by_text')} AS n_text
    FROM per_property
)
SELECT property_id, best_by_number, best_by_text,
       {_grade_sql('n_num')} AS grade_by_number, {_grade_sql('n_text')} AS grade_by_text
FROM numbered
WHERE n_num IS DISTINCT FROM n_text OR {_grade_sql('n_num')} <> {_grade_sql('n_text')}"""

BUILDING_GHG_INTENSITY_BY_USE_TYPE_SQL = f"""WITH newest AS (
    SELECT *, {plain_number_sql('total_ghg_emissions')} AS ghg
    FROM building_benchmarks WHERE {_NEWEST_SQL}
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY property_id
            ORDER BY generation_date DESC NULLS LAST, ghg DESC NULLS LAST,
                     property_gfa DESC NULLS LAST, largest_property_use_type DESC NULLS LAST) AS rn
        FROM newest)
    WHERE rn = 1
),
sums AS (
    SELECT largest_property_use_type AS Largest_Property_Use_Type,
           count(*) AS n_properties,
           count(*) FILTER (WHERE ghg IS NOT NULL AND property_gfa > 0) AS n_reporting,
           sum(CASE WHEN ghg IS NOT NULL AND property_gfa > 0 THEN ghg END) AS total_ghg_tco2e,
           sum(CASE WHEN ghg IS NOT NULL AND property_gfa > 0 THEN property_gfa END) AS total_gfa_sqft
    FROM latest GROUP BY 1
)
SELECT *, CASE WHEN total_gfa_sqft = 0 THEN NULL ELSE total_ghg_tco2e * 1000.0 / total_gfa_sqft END
          AS kg_co2e_per_sqft
FROM sums"""

BUILDING_ENERGY_USE_INTENSITY_BY_USE_TYPE_SQL = f"""WITH newest AS (
    SELECT *, {plain_number_sql('total_ghg_emissions')} AS ghg, {plain_number_sql('site_eui')} AS eui
    FROM building_benchmarks WHERE {_NEWEST_SQL}
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY property_id
            ORDER BY generation_date DESC NULLS LAST, ghg DESC NULLS LAST,
                     property_gfa DESC NULLS LAST, largest_property_use_type DESC NULLS LAST) AS rn
        FROM newest)
    WHERE rn = 1
)
SELECT largest_property_use_type AS Largest_Property_Use_Type,
       count(*) AS n_properties,
       count(*) FILTER (WHERE eui IS NOT NULL AND property_gfa > 0) AS n_reporting,
       sum(CASE WHEN eui IS NOT NULL AND property_gfa > 0 THEN property_gfa END) AS total_gfa_sqft,
       sum(CASE WHEN eui IS NOT NULL AND property_gfa > 0 THEN eui * property_gfa END)
         / sum(CASE WHEN eui IS NOT NULL AND property_gfa > 0 THEN property_gfa END) AS weighted_site_eui
FROM latest GROUP BY 1"""

EMISSIONS_LIKE_FOR_LIKE_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)},
standing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY property_id, report_year
            ORDER BY generation_date DESC NULLS LAST, ghg DESC NULLS LAST,
                     property_gfa DESC NULLS LAST, largest_property_use_type DESC NULLS LAST) AS rn
        FROM (SELECT *, {plain_number_sql('total_ghg_emissions')} AS ghg FROM building_benchmarks)
        WHERE coalesce(CAST(generation_date AS DATE) <= (SELECT d FROM cutoff), true))
    WHERE rn = 1 AND ghg IS NOT NULL
)
SELECT y.report_year, y.largest_property_use_type, count(*) AS properties,
       sum(p.ghg) AS previous_tons, sum(y.ghg) AS current_tons,
       (sum(y.ghg) - sum(p.ghg)) / nullif(sum(p.ghg), 0) AS change
FROM standing y JOIN standing p ON y.property_id = p.property_id AND y.report_year = p.report_year + 1
GROUP BY 1, 2"""

EMISSIONS_COUNTED_ONCE_SQL = f"""WITH RECURSIVE {fiscal_cutoff_cte(DATASET)},
standing AS (
    SELECT report_year AS y, property_id AS id, ghg,
           CASE WHEN regexp_full_match(trim(parent_property_id), '[0-9]+')
                THEN TRY_CAST(trim(parent_property_id) AS BIGINT) END AS parent
    FROM (SELECT *, row_number() OVER (
              PARTITION BY property_id, report_year
              ORDER BY generation_date DESC NULLS LAST, ghg DESC NULLS LAST,
                       parent_property_id DESC NULLS LAST) AS rn
          FROM (SELECT *, {plain_number_sql('total_ghg_emissions')} AS ghg FROM building_benchmarks)
          WHERE coalesce(CAST(generation_date AS DATE) <= (SELECT d FROM cutoff), true))
    WHERE rn = 1
),
named AS (
    SELECT s.y, s.id, s.parent FROM standing s JOIN standing p ON p.y = s.y AND p.id = s.parent
    WHERE s.parent <> s.id
),
above AS (
    SELECT y, id, parent AS ancestor FROM named
    UNION
    SELECT a.y, a.id, n.parent FROM above a JOIN named n ON n.y = a.y AND n.id = a.ancestor
),
circle_starts AS (SELECT y, id FROM above GROUP BY y, id HAVING min(ancestor) = id),
parents AS (SELECT * FROM named ANTI JOIN circle_starts USING (y, id)),
ancestors AS (
    SELECT y, id, parent AS ancestor FROM parents
    UNION
    SELECT a.y, a.id, p.parent FROM ancestors a JOIN parents p ON p.y = a.y AND p.id = a.ancestor
),
included AS (
    SELECT DISTINCT a.y, a.id FROM ancestors a JOIN standing s ON s.y = a.y AND s.id = a.ancestor
    WHERE s.ghg IS NOT NULL
)
SELECT s.y AS report_year, count(*) AS properties, count(*) FILTER (i.id IS NULL) AS properties_counted,
       sum(s.ghg) AS reported_tons, sum(s.ghg) FILTER (i.id IS NULL) AS counted_tons
FROM standing s LEFT JOIN included i ON i.y = s.y AND i.id = s.id
WHERE s.ghg IS NOT NULL GROUP BY s.y"""
