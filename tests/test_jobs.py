"""Scheduled report jobs run independently and publish whole outputs."""

import json
import os
import shutil

from civicstat.plans import jobs
from civicstat.sinks.publish import current_outputs


def test_jobs_are_independent(spark, data_root, scratch):
    # Only the tonnage table and the metadata are landed: the other jobs raise.
    base = os.path.join(scratch, "landed")
    os.makedirs(base)
    for name in ("tonnage_monthly", "dataset_metadata"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", f"{base}/{name}.parquet")
    out = os.path.join(scratch, "published")
    status = {r.job: r.status for r in jobs.run_all_reports(spark, base, out).collect()}
    assert set(status) == set(jobs.SCHEDULED_JOBS)
    assert status["diversion_rate"] == "published"
    assert all(s == "error" for j, s in status.items() if j != "diversion_rate")
    rows = spark.read.option("header", True).csv(f"{out}/diversion_rate").collect()
    assert rows and list(rows[0].asDict()) == ["fy", "borough", "diversion_rate"]
    fys = [int(r.fy) for r in rows]
    assert fys == sorted(fys)


def test_rerun_rewrites_outputs_whole(spark, data_root, scratch):
    out = os.path.join(scratch, "published")
    base = f"{data_root}/sf0.01"
    first = {r.job: r.status for r in jobs.run_all_reports(spark, base, out).collect()}
    second = {r.job: r.status for r in jobs.run_all_reports(spark, base, out).collect()}
    assert first == second
    assert "error" not in first.values()
    for job, status in first.items():
        if job == "diversion_rate":
            path = f"{out}/diversion_rate"
            assert os.path.exists(path) == (status == "published")
    published = [d for d in os.listdir(out) if not d.startswith("_")]
    for d in published:
        parts = [f for f in os.listdir(f"{out}/{d}") if f.startswith("part-")]
        assert parts and os.path.exists(f"{out}/{d}/_SUCCESS")
    staging = f"{out}/_staging"
    assert not os.path.exists(staging) or not os.listdir(staging)
    pm = spark.read.option("header", True).csv(f"{out}/PM25_by_CD")
    assert pm.columns == ["GeoID", "Year", "Value", "Unit", "MeasureName"] and pm.count() > 0
    in_place = {r.job: r.published_rows for r in jobs.published_rows(spark, out).collect()}
    assert {job for job, n in in_place.items() if n} == {job for job, s in first.items() if s == "published"}
    assert sum(in_place.values()) == sum(r.n_rows for r in current_outputs(spark, out).collect())


def test_report_check_results_cover_every_job(spark, data_root):
    rows = jobs.report_check_results(spark, f"{data_root}/sf0.01").collect()
    assert {r.report for r in rows} == set(jobs.SCHEDULED_JOBS) | {jobs.CHARGER_POINTS_JOB.name}
    assert all(r.passed == (r.n_failed == 0) for r in rows if r.report != "air_quality")
    assert all(r.passed == (r.n_failed == 0 and r.n_rows > 0) for r in rows if r.report == "air_quality")


def test_charger_points_layer_is_geojson(spark, data_root, scratch):
    out = os.path.join(scratch, "published")
    assert jobs.publish_charger_points(spark, f"{data_root}/sf0.01", out) == "published"
    layer = f"{out}/ev_fleet_station_network"
    lines = [line for p in sorted(os.listdir(layer)) if p.startswith("part-")
             for line in open(os.path.join(layer, p))]
    features = [json.loads(line) for line in lines]
    n = spark.read.parquet(f"{data_root}/sf0.01/charging_stations.parquet").where("latitude IS NOT NULL").count()
    assert len(features) == n
    with_point = [f for f in features if f["geometry"] is not None]
    assert all(f["type"] == "Feature" and f["geometry"]["type"] == "Point" for f in with_point)
    assert all(set(f["properties"]) == {"agency", "street", "station_name", "borough",
                                        "community_district", "type_of_charger"} for f in features)
