"""The scheduled report jobs: build outputs, check them, publish them.

Each job turns the landed source tables into one or more report outputs
and a table of plausibility checks. ``run_all_reports`` runs every job
independently: a job that fails its checks publishes nothing (earlier
outputs stay), a job that raises is reported as ``error``, and neither
stops the others. ``report_check_results`` computes every check of every
job without publishing anything.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import quality
from civicstat.operators.frames import literal_frame, union_all
from civicstat.operators.joins import written_table
from civicstat.operators.measures import counts_and_proportions
from civicstat.plans import (
    air_quality,
    buildings,
    chargers,
    emissions,
    indicators,
    organics,
    solar,
    vehicles,
    waste,
)
from civicstat.sinks.publish import Sink, current_outputs, publish_if_valid, publish_valid_groups
from civicstat.sources.tables import SourceTables, tables_of

log = logging.getLogger(__name__)

PUBLISHED = "published"
REJECTED = "rejected"
ERROR = "error"


@dataclass(frozen=True)
class Output:
    """One published file of a job: the report it holds, how it is written, and its rules."""

    report: str
    sink: Sink
    rules: tuple[quality.Rule | quality.GroupRule, ...] = ()


@dataclass(frozen=True)
class ReportJob:
    """Outputs that are published together, and how they are computed."""

    name: str
    build: Callable[[SourceTables], dict[str, DataFrame]]
    outputs: dict[str, Output]
    derive: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None

    def checks(self, built: dict[str, DataFrame]) -> DataFrame | None:
        """A verdict for each rule of each output; None if no output has rules."""
        parts = [quality.rule_checks(built[name], out.rules)
                 for name, out in self.outputs.items() if out.rules]
        return quality.combine(parts) if parts else None

    def failing_rows(self, built: dict[str, DataFrame]) -> DataFrame:
        """Rows ``(job, report, reason, failing_row)`` for all outputs."""
        return union_all([_problems(self.name, out.report, quality.failing_rows(built[name], out.rules))
                          for name, out in self.outputs.items()])


def _problems(job: str, report: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(job).alias("job"), F.lit(report).alias("report"), "reason", "failing_row")


# -- what each job builds ------------------------------------------------------------

def _diversion(t: SourceTables) -> dict[str, DataFrame]:
    return {"diversion_rate": waste.diversion_rate_by_borough(t.tonnage_monthly, t.dataset_metadata)}


def _lane_miles(t: SourceTables) -> dict[str, DataFrame]:
    return {"bicycle_lane_miles": indicators.bicycle_lane_miles(t.mmr_indicators, t.dataset_metadata)}


def _parking(t: SourceTables) -> dict[str, DataFrame]:
    return {"bike_parking_spaces": indicators.bike_parking_spaces(t.mmr_indicators, t.dataset_metadata)}


def _fleet(t: SourceTables) -> dict[str, DataFrame]:
    return {"ev_fleet_count": indicators.ev_fleet_count(t.mmr_indicators, t.dataset_metadata)}


def _registered(t: SourceTables) -> dict[str, DataFrame]:
    return {"electric_vehicles_registered":
            vehicles.electric_vehicles_registered(t.vehicle_registrations)}


def _energy_star(t: SourceTables) -> dict[str, DataFrame]:
    points = buildings.building_score_points(t.building_benchmarks)
    return {"energy_star_scores__deduplicated_buildings_scores": points}


def _grade_shares(o: dict[str, DataFrame]) -> dict[str, DataFrame]:
    points = o["energy_star_scores__deduplicated_buildings_scores"]
    return {"energy_star_scores__count_and_proportion_by_grade":
            counts_and_proportions(points, ["Energy_Rating"])}


def _ghg(t: SourceTables) -> dict[str, DataFrame]:
    inv = t.ghg_inventory
    return {
        "ghg_emissions__total_by_sector": emissions.total_by_sector(inv),
        "ghg_emissions__buildings_by_sector_by_fuel": emissions.buildings_by_fuel(inv),
        "ghg_emissions__buildings_change": emissions.buildings_change(inv),
        "ghg_emissions__transportation_change": emissions.transportation_change(inv),
    }


def _solar(t: SourceTables) -> dict[str, DataFrame]:
    p, m = t.solar_projects, t.dataset_metadata
    return {
        "solar_installed_mw_by_year": solar.mw_by_year(p, m),
        "solar_installed_remaining": solar.goal_progress(p, m),
        "solar_annual_to_meet_goal": solar.annual_to_goal(p, m),
    }


def _organics(t: SourceTables) -> dict[str, DataFrame]:
    return {"organics_collection": organics.organics_collection(t.organics_participation)}


def _chargers(t: SourceTables) -> dict[str, DataFrame]:
    return {"ev_fleet_station_network": chargers.charger_points(t.charging_stations)}


def _csv(report: str, rules: tuple, *sort_by: str) -> Output:
    return Output(report, Sink("csv", sort_by), rules)


REPORT_JOBS: tuple[ReportJob, ...] = (
    ReportJob("diversion_rate", _diversion, {
        "diversion_rate": _csv("diversion_rate_by_borough", waste.DIVERSION_RATE_RULES, "fy", "borough")}),
    ReportJob("bicycle_lane_miles", _lane_miles, {
        "bicycle_lane_miles": _csv("bicycle_lane_miles", indicators.BICYCLE_LANE_MILES_RULES,
                                   "fiscalyear", "indicator")}),
    ReportJob("bike_parking_spaces", _parking, {
        "bike_parking_spaces": _csv("bike_parking_spaces", indicators.BIKE_PARKING_SPACES_RULES,
                                    "fiscalyear")}),
    ReportJob("ev_fleet_count", _fleet, {
        "ev_fleet_count": _csv("ev_fleet_count", indicators.EV_FLEET_COUNT_RULES, "fiscalyear")}),
    ReportJob("electric_vehicles_registered", _registered, {
        "electric_vehicles_registered": _csv(
            "electric_vehicles_registered", vehicles.ELECTRIC_VEHICLES_REGISTERED_RULES, "fuel_group")}),
    ReportJob("energy_star_scores", _energy_star, {
        "energy_star_scores__deduplicated_buildings_scores":
            Output("building_score_points", Sink("geojson")),
        "energy_star_scores__count_and_proportion_by_grade":
            _csv("building_grade_shares", buildings.GRADE_SHARES_RULES, "Energy_Rating")},
        derive=_grade_shares),
    ReportJob("ghg_emissions", _ghg, {
        "ghg_emissions__total_by_sector":
            _csv("ghg_total_by_sector", emissions.TOTAL_BY_SECTOR_RULES, "year", "sector"),
        "ghg_emissions__buildings_by_sector_by_fuel": _csv(
            "ghg_buildings_by_fuel", emissions.BUILDINGS_BY_FUEL_RULES, "category_label", "source_group"),
        "ghg_emissions__buildings_change": _csv(
            "ghg_buildings_change", emissions.BUILDINGS_CHANGE_RULES, "category_label", "source_label"),
        "ghg_emissions__transportation_change": _csv(
            "ghg_transportation_change", emissions.TRANSPORTATION_CHANGE_RULES, "category_label")}),
    ReportJob("installed_solar", _solar, {
        "solar_installed_mw_by_year": _csv("solar_mw_by_year", solar.MW_BY_YEAR_RULES, "year"),
        "solar_installed_remaining": _csv("solar_goal_progress", solar.GOAL_PROGRESS_RULES),
        "solar_annual_to_meet_goal": _csv("solar_annual_to_goal", ())}),
    ReportJob("organics_collection", _organics, {
        "organics_collection": _csv("organics_collection", organics.ORGANICS_COLLECTION_RULES,
                                    "fiscal_year", "measure")}),
)

# Published on demand, not in the scheduled run.
CHARGER_POINTS_JOB = ReportJob("ev_fleet_station_network", _chargers, {
    "ev_fleet_station_network": Output("charger_points", Sink("geojson"))})

AIR_QUALITY_JOB = "air_quality"
SCHEDULED_JOBS = tuple(j.name for j in REPORT_JOBS) + (AIR_QUALITY_JOB,)


def _pollutant_file(pollutant: str) -> str:
    return f"{pollutant}_by_CD"


def air_table(t: SourceTables) -> DataFrame:
    return air_quality.air_quality_latest(t.air_measurements, t.air_time_periods, t.air_measure_catalog)


def run_report_job(spark: SparkSession, job: ReportJob, base_dir: str | SourceTables,
                   out_dir: str) -> str:
    t = tables_of(spark, base_dir)
    outputs = job.build(t)
    sinks = {name: out.sink for name, out in job.outputs.items()}
    result = publish_if_valid(spark, outputs, sinks, job.checks, out_dir, job.failing_rows, job.derive)
    return PUBLISHED if result.published else REJECTED


def run_air_quality_job(spark: SparkSession, base_dir: str | SourceTables, out_dir: str) -> str:
    """Publish each pollutant whose values pass; reject the job if any pollutant fails."""
    table = air_table(tables_of(spark, base_dir))
    result = publish_valid_groups(
        spark, table, "pollutant", air_quality.air_quality_checks,
        _pollutant_file, Sink("csv", ("GeoID",)), out_dir,
    )
    return PUBLISHED if result.published else REJECTED


def publish_charger_points(spark: SparkSession, base_dir: str | SourceTables, out_dir: str) -> str:
    """Publish the charging-station point layer if it has at least one station."""
    return run_report_job(spark, CHARGER_POINTS_JOB, base_dir, out_dir)


def _run_one(spark: SparkSession, name: str, base_dir: str | SourceTables,
             out_dir: str) -> tuple[str, str]:
    try:
        if name == AIR_QUALITY_JOB:
            return name, run_air_quality_job(spark, base_dir, out_dir)
        job = next(j for j in REPORT_JOBS if j.name == name)
        return name, run_report_job(spark, job, base_dir, out_dir)
    except Exception:  # one job's failure must not stop the others
        log.exception("report job %s failed", name)
        return name, ERROR


def run_all_reports(spark: SparkSession, base_dir: str | SourceTables, out_dir: str,
                    jobs: tuple[str, ...] = SCHEDULED_JOBS, parallelism: int = 4) -> DataFrame:
    """Run every scheduled job independently and return ``(job, status)`` rows.

    ``base_dir`` is a folder of landed tables or a table accessor such as
    :class:`~civicstat.sources.tables.CatalogTables`.

    Jobs are submitted from a few threads so that small jobs share the
    cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = list(pool.map(lambda n: _run_one(spark, n, base_dir, out_dir), jobs))
    return literal_frame(spark, outcomes, "job string, status string")


def published_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows ``(job, published_rows)``: what each scheduled job's published files hold together now.

    The files in place are counted, without headers; a point layer counts its
    features. A job that never published has 0.
    """
    outputs = {name: (job.name, out.sink.kind) for job in REPORT_JOBS for name, out in job.outputs.items()}
    outputs |= {_pollutant_file(p): (AIR_QUALITY_JOB, "csv") for p, _, _ in air_quality.POLLUTANTS}
    parts = [literal_frame(spark, [(job, 0) for job in SCHEDULED_JOBS], "job string, n long")]
    for row in current_outputs(spark, out_dir).collect():
        if row["output"] in outputs:
            job, kind = outputs[row["output"]]
            path = f"{out_dir}/{row['output']}"
            rows = (spark.read.text(path) if kind == "geojson" else
                    spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path))
            parts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(job).alias("job"), "n"))
    return union_all(parts).groupBy("job").agg(F.sum("n").alias("published_rows"))


def with_derived(job: ReportJob, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return outputs if job.derive is None else {**outputs, **job.derive(outputs)}


def _all_checks(job: ReportJob, t: SourceTables) -> DataFrame:
    built = with_derived(job, job.build(t))
    present = [quality.non_empty_check(built[name], f"{out.report}_has_rows")
               for name, out in job.outputs.items()]
    own = job.checks(built)
    return quality.combine(present if own is None else [own, *present], job.name)


def report_check_results(spark: SparkSession, base_dir: str | SourceTables) -> DataFrame:
    """Every check of every report job (the charger layer included), computed without writing.

    As in publishing, a report without rows fails.
    """
    t = tables_of(spark, base_dir)
    parts = [_all_checks(job, t) for job in (*REPORT_JOBS, CHARGER_POINTS_JOB)]
    air = air_quality.air_quality_checks(air_table(t)).select(
        F.lit(AIR_QUALITY_JOB).alias("report"), *quality.CHECK_COLUMNS
    )
    return union_all([*parts, air])


# Reports whose rows are not listed one by one: a point layer as large as its
# source, and a report that repeats a figure of another one.
NOT_LISTED = ("building_score_points", "solar_annual_to_goal")


def report_failing_rows(spark: SparkSession, base_dir: str | SourceTables,
                        parallelism: int = 4) -> DataFrame:
    """Rows ``(job, report, reason, failing_row)`` that keep scheduled reports from being published.

    Lists every row out of its bounds (``out_of_range``), every group that a
    report must have but lacks (``missing_group``) and every report, or
    pollutant, without rows (``no_rows``). Each report is written once to the
    work folder and read from there, so that the rows listed are those
    judged and nothing is computed twice.
    """
    t = tables_of(spark, base_dir)

    def of_job(job: ReportJob) -> list[DataFrame]:
        built = with_derived(job, job.build(t))
        return [_problems(job.name, out.report, quality.failing_rows(
                    written_table(built[name], f"report-{out.report}"), out.rules))
                for name, out in job.outputs.items() if out.report not in NOT_LISTED]

    def of_air() -> list[DataFrame]:
        table = written_table(air_table(t), "report-air_quality_latest")
        return [_problems(AIR_QUALITY_JOB, "air_quality_latest", air_quality.failing_pollutant_rows(table))]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = [pool.submit(of_air), *(pool.submit(of_job, job) for job in REPORT_JOBS)]
        return union_all([rows for each in found for rows in each.result()])


def report_failing_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_failing_rows(spark, base_dir)


def report_check_results_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_check_results(spark, base_dir)
