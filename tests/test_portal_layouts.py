"""Extracts as arrays and as lines, broken records, and small corrections of reports."""

import datetime
import json

import pytest
from pyspark.sql.types import StructType

from civicstat.plans import solar

FIELDS, TYPES = ("id", "name"), ("number", "text")


def made_up_solar(spark, updated):
    when = datetime.datetime(2014, 5, 1)
    rows = [(1, "Pipeline", "Kings", 2000.0, when), (1, "Pipeline", "Kings", 2000.0, when),
            (2, "Pipeline", "KINGS", 500.0, when)]
    projects = spark.createDataFrame(
        rows, "project_id long, project_status string, county string, estimated_pv_system_size double, "
              "interconnection_date timestamp_ntz")
    metadata = spark.createDataFrame([("solar_projects", updated)], "dataset string, data_updated_at string")
    return projects, metadata


def test_repeated_rows_are_one_pending_project(spark):
    projects, _ = made_up_solar(spark, "2020-03-01T00:00:00Z")
    assert [tuple(r) for r in solar.pending_mw_by_county(projects).collect()] == [("KINGS", 2, 2.5)]


def test_no_progress_before_the_first_complete_year(spark):
    assert solar.cumulative_progress(*made_up_solar(spark, "2014-06-01T00:00:00Z")).collect() == []
    years = solar.cumulative_progress(*made_up_solar(spark, "2016-06-01T00:00:00Z")).collect()
    assert sorted(r.year for r in years) == [2014, 2015]
