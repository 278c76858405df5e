"""Landed JSON extracts (exact round trips) and streaming restarts on small made-up files."""

import datetime as dt
import os

from pyspark.sql import types as T

from civicstat.plans import waste
from civicstat.streaming import reports as streams

FIELDS = ("id", "size", "when", "name")
TYPES = ("number", "number", "floating_timestamp", "text")


def _sample(spark):
    # Made-up extract rows, including nulls and a value that is not a number.
    return spark.createDataFrame(
        [
            (1, 2.5, dt.datetime(2024, 1, 2, 3, 4, 5), "a"),
            (2, None, None, None),
            (2, None, None, None),
            (3, 1e7, dt.datetime(2024, 12, 31, 23, 59), 'quote " and, comma'),
        ],
        "id long, size double, when timestamp_ntz, name string",
    )


def _walk(root):
    for d, _, files in os.walk(root):
        for f in files:
            yield os.path.join(d, f)


def _tonnage_rows(spark, rows):
    return spark.createDataFrame(rows, streams.TONNAGE_SCHEMA)


def _t(month, borough, refuse, paper):
    # A made-up monthly tonnage row for the stream tests.
    return (month, borough, "1", "1", 101, refuse, paper, None, None, None, None, None, None)


def test_diversion_stream_survives_restart_and_late_rows(spark, scratch):
    meta = spark.createDataFrame(
        [("tonnage_monthly", "t", "city", "2025-08-01T12:00:00+0000", None)],
        "dataset string, table_id string, collection string, data_updated_at string, "
        "metadata_updated_at string",
    )
    source, ckpt, out = (os.path.join(scratch, p) for p in ("src", "ckpt", "out"))
    wave1 = [_t("2024 / 07", "Bronx", 60.0, 40.0), _t("2024 / 8", None, 10.0, 0.0)]
    wave2 = [_t("2024 / 07", "Bronx", 100.0, 0.0), _t("2023 / 01", "Bronx", 1.0, 1.0),
             _t("2025 / 07", "Bronx", 1.0, 1.0)]  # a late month and an unfinished year
    _tonnage_rows(spark, wave1).write.parquet(os.path.join(source, "w1"))
    streams.start_diversion_rate_stream(spark, source + "/*", meta, ckpt, out).awaitTermination()
    _tonnage_rows(spark, wave2).write.parquet(os.path.join(source, "w2"))
    streams.start_diversion_rate_stream(spark, source + "/*", meta, ckpt, out).awaitTermination()
    # Running the stream again with nothing new must not count anything twice.
    streams.start_diversion_rate_stream(spark, source + "/*", meta, ckpt, out).awaitTermination()

    got = {(r.fy, r.borough): r.diversion_rate
           for r in streams.diversion_rate_stream_result(spark, out, meta).collect()}
    everything = _tonnage_rows(spark, wave1 + wave2)
    want = {(r.fy, r.borough): r.diversion_rate
            for r in waste.diversion_rate_by_borough(everything, meta).collect()}
    assert got == want == {(2025, "Bronx"): 40.0 / 200.0, (2025, None): 0.0, (2023, "Bronx"): 0.5}
    # A rate of 0 fails the strict (0, 1) range check, so no CSV is published.
    assert not os.path.exists(os.path.join(out, "diversion_rate"))


def test_vehicle_stream_counts_each_vin_once(spark, scratch):
    source, ckpt, out = (os.path.join(scratch, p) for p in ("src", "ckpt", "out"))
    schema = streams.REGISTRATION_SCHEMA
    # Made-up registrations: a repeat in a later file, a lower-cased vin, and a gas/diesel vin.
    w1 = [("V1", "VEH", "KINGS", "ELECTRIC"), ("V2", "VEH", "QUEENS", "GAS")]
    w2 = [("V1", "VEH", "BRONX", "ELECTRIC"), ("v1", "VEH", "KINGS", "ELECTRIC"),
          ("V2", "VEH", "QUEENS", "DIESEL"), ("V3", "VEH", "ALBANY", "GAS"), ("V4", "TRL", "KINGS", "GAS")]
    spark.createDataFrame(w1, schema).write.parquet(os.path.join(source, "w1"))
    streams.start_electric_vehicles_stream(spark, source + "/*", ckpt, out).awaitTermination()
    spark.createDataFrame(w2, schema).write.parquet(os.path.join(source, "w2"))
    streams.start_electric_vehicles_stream(spark, source + "/*", ckpt, out).awaitTermination()
    got = {r.fuel_group: (r.vehicle_count, r.pct)
           for r in streams.electric_vehicles_stream_result(spark, out).collect()}
    assert got == {"ELECTRIC": (2, 2 / 3), "GAS_AND_DIESEL": (1, 1 / 3)}


def test_extract_row_audit_stream_lists_empty_files(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("land", "ckpt", "out"))
    os.makedirs(landing)
    lines = {"a.json": 3, "b.json": 1000, "c.json": 0, "with space.json": 2, "pct%41.json": 1,
             "glob[1].json": 4}
    for name, n in lines.items():
        with open(os.path.join(landing, name), "w") as f:
            f.writelines('{"vin": "X%d"}\n' % i for i in range(n))
    streams.start_extract_row_audit_stream(spark, landing, ckpt, out,
                                           max_files_per_trigger=1).awaitTermination()
    with open(os.path.join(landing, "d.json"), "w") as f:
        f.write('{"vin": "Y"}\n')
    streams.start_extract_row_audit_stream(spark, landing, ckpt, out).awaitTermination()
    got = {r.file_name: (r.n_rows, r.status)
           for r in streams.extract_row_audit_result(spark, out).collect()}
    assert got == {"a.json": (3, "ok"), "b.json": (1000, "possibly_truncated"),
                   "c.json": (0, "empty"), "d.json": (1, "ok"), "with space.json": (2, "ok"),
                   "pct%41.json": (1, "ok"), "glob[1].json": (4, "ok")}



def test_extract_row_audit_with_only_empty_files(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("land", "ckpt", "out"))
    os.makedirs(landing)
    open(os.path.join(landing, "nothing.json"), "w").close()
    streams.start_extract_row_audit_stream(spark, landing, ckpt, out).awaitTermination()
    got = [tuple(r) for r in streams.extract_row_audit_result(spark, out).collect()]
    assert got == [("nothing.json", 0, "empty")]


def test_stream_snapshots_do_not_pile_up(spark, scratch):
    meta = spark.createDataFrame(
        [("tonnage_monthly", "t", "city", "2025-08-01T12:00:00+0000", None)],
        "dataset string, table_id string, collection string, data_updated_at string, "
        "metadata_updated_at string",
    )
    source, ckpt, out = (os.path.join(scratch, p) for p in ("src", "ckpt", "out"))
    for i, month in enumerate(["2024 / 07", "2024 / 08", "2024 / 09"]):
        _tonnage_rows(spark, [_t(month, "Bronx", 60.0, 40.0)]).write.parquet(os.path.join(source, f"w{i}"))
    streams.start_diversion_rate_stream(spark, source + "/*", meta, ckpt, out,
                                        max_files_per_trigger=1).awaitTermination()
    got = streams.diversion_rate_stream_result(spark, out, meta).collect()
    assert [(r.fy, r.borough, r.diversion_rate) for r in got] == [(2025, "Bronx", 0.4)]
    assert not os.path.exists(os.path.join(out, "_history", streams.DIVERSION_SUMS))


def test_extract_row_audit_counts_like_the_json_reader(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, p) for p in ("land", "ckpt", "out"))
    os.makedirs(landing)
    # Made-up lines: a blank line, a malformed object and whitespace around objects.
    with open(os.path.join(landing, "mixed.json"), "w") as f:
        f.write('{"vin": "A"}\n\n  {"vin": "B"}  \n{"vin": \n   \n{"vin": "C"}')
    streams.start_extract_row_audit_stream(spark, landing, ckpt, out).awaitTermination()
    got = streams.extract_row_audit_result(spark, out).first()
    want = spark.read.schema("vin string").json(landing).count()
    assert (got.file_name, got.n_rows) == ("mixed.json", want) and want == 4
