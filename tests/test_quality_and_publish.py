"""Checks and check-gated publishing on small hand-built tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from civicstat.operators import quality
from civicstat.sinks.files import write_csv
from civicstat.sinks import publish
from civicstat.sinks.publish import Sink, publish_if_valid, publish_valid_groups


def _row(df):
    return df.first().asDict()


def test_range_check_null_and_nan_fail(spark):
    df = spark.createDataFrame([(0.5,), (None,), (float("nan"),), (1.0,)], "v double")
    r = _row(quality.range_check(df, "c", "v", 0, 1, low_strict=True, high_strict=True))
    assert (r["n_rows"], r["n_failed"], r["passed"]) == (4, 3, False)


def test_range_check_empty_passes_and_non_empty_fails(spark):
    df = spark.createDataFrame([], "v double")
    assert _row(quality.range_check(df, "c", "v", 0, 1))["passed"] is True
    assert _row(quality.non_empty_check(df, "c"))["passed"] is False


def test_latest_row_check_ignores_older_nulls(spark):
    df = spark.createDataFrame([(2023, None), (2024, 10.0)], "y int, v double")
    assert _row(quality.latest_row_check(df, "c", "y", "v", 0, 20))["passed"] is True
    df = spark.createDataFrame([(2023, 10.0), (2024, None)], "y int, v double")
    assert _row(quality.latest_row_check(df, "c", "y", "v", 0, 20))["passed"] is False


def test_grouped_range_check_missing_group_fails(spark):
    bounds = [("a", 0.0, 10.0), ("b", 0.0, 10.0)]
    df = spark.createDataFrame([(2020, "a", 5.0), (2020, "b", 5.0), (2021, "a", 5.0)],
                               "y int, g string, v double")
    r = _row(quality.grouped_range_check(df, "c", "y", "g", "v", bounds))
    assert (r["n_rows"], r["n_failed"], r["passed"]) == (4, 1, False)


def test_max_below_check(spark):
    df = spark.createDataFrame([("s", 5), ("s", 9999), ("b", 10**7)], "m string, v long")
    assert _row(quality.max_below_check(df, "c", "v", 10000, F.col("m") == "s"))["passed"] is True
    assert _row(quality.max_below_check(df, "c", "v", 10000))["passed"] is False
    assert _row(quality.max_below_check(df, "c", "v", 10, F.col("m") == "x"))["passed"] is False


def _csv_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.option("header", True).csv(path).collect())


def test_publish_replaces_whole_output_or_nothing(spark, scratch):
    out = os.path.join(scratch, "out")
    sinks = {"t": Sink("csv", ("k",))}

    def checks(outputs):
        return quality.range_check(outputs["t"], "v_within_0_1", "v", 0, 1)

    good = spark.createDataFrame([(1, 0.5), (2, 0.25)], "k int, v double")
    assert publish_if_valid(spark, {"t": good}, sinks, checks, out).published
    assert _csv_rows(spark, f"{out}/t") == [("1", "0.5"), ("2", "0.25")]

    bad = spark.createDataFrame([(1, 0.5), (3, 7.0)], "k int, v double")

    def violations(outputs):
        return outputs["t"].where(~quality.within("v", 0, 1))

    result = publish_if_valid(spark, {"t": bad}, sinks, checks, out, violations)
    assert not result.published and result.checks[0]["n_failed"] == 1
    found = spark.read.parquet(f"{result.rejected}/failing_rows")
    assert [tuple(r) for r in found.collect()] == [(3, 7.0)]
    assert _csv_rows(spark, f"{out}/t") == [("1", "0.5"), ("2", "0.25")]

    newer = spark.createDataFrame([(9, 0.75)], "k int, v double")
    assert publish_if_valid(spark, {"t": newer}, sinks, checks, out).published
    assert _csv_rows(spark, f"{out}/t") == [("9", "0.75")]
    assert len(glob.glob(f"{out}/_history/t/*/part-*.csv")) == 1
    assert not glob.glob(f"{out}/_staging/*/*")


def test_all_failing_rows_are_reported_and_empty_outputs_rejected(spark, scratch):
    out = os.path.join(scratch, "out")
    sinks = {"t": Sink("csv", ("k",))}
    checks = lambda o: quality.range_check(o["t"], "v_within_0_1", "v", 0, 1)
    good = spark.createDataFrame([(1, 0.5)], "k int, v double")
    assert publish_if_valid(spark, {"t": good}, sinks, checks, out).published
    assert not publish_if_valid(spark, {"t": good.limit(0)}, sinks, checks, out).published
    assert _csv_rows(spark, f"{out}/t") == [("1", "0.5")]
    bad = spark.range(500).selectExpr("cast(id as int) k", "2.0D v")
    result = publish_if_valid(spark, {"t": bad}, sinks, checks, out)
    assert spark.read.parquet(f"{result.rejected}/t").count() == 500


def test_a_run_stopped_between_two_moves_is_finished(spark, scratch, monkeypatch):
    out, names = os.path.join(scratch, "out"), ["a", "b", "c", "d"]
    checks = lambda o: quality.range_check(o["a"], "v_within_0_9", "v", 0, 9)
    run = lambda v: publish_if_valid(
        spark, {n: spark.createDataFrame([(v,)], "v double") for n in names}, {}, checks, out)
    files = lambda: [_csv_rows(spark, f"{out}/{n}") for n in names]
    assert run(1.0).published
    move, moves = publish.move_path, []

    def stop_early(*args):
        moves.append(args)
        # Outputs take two moves each; the fourth would put the second one in place.
        if len(moves) == 4:
            raise KeyboardInterrupt
        move(*args)

    monkeypatch.setattr(publish, "move_path", stop_early)
    with pytest.raises(KeyboardInterrupt):
        run(2.0)
    monkeypatch.setattr(publish, "move_path", move)
    assert not os.path.exists(f"{out}/b")
    assert not run(99.0).published
    assert files() == [[("2.0",)]] * 4
    assert run(3.0).published and files() == [[("3.0",)]] * 4


def test_csv_numbers_are_plain(spark, scratch):
    df = spark.createDataFrame([(1, 43546394.5), (2, 0.00001), (3, None), (4, 0.1)], "k int, v double")
    write_csv(df, f"{scratch}/t", ["k"])
    assert _csv_rows(spark, f"{scratch}/t") == [
        ("1", "43546394.5"), ("2", "0.00001"), ("3", None), ("4", "0.1")]


def test_publish_valid_groups_keeps_failing_group_file(spark, scratch):
    out = os.path.join(scratch, "out")

    def checks(df):
        return df.groupBy("g").agg(F.bool_and(quality.within("v", 0, 100)).alias("passed"))

    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, v double")
    publish_valid_groups(spark, first, "g", checks, lambda g: f"{g}_file", Sink("csv"), out)
    second = spark.createDataFrame([("a", 3.0), ("b", 500.0)], "g string, v double")
    result = publish_valid_groups(spark, second, "g", checks, lambda g: f"{g}_file", Sink("csv"), out)
    assert result.published is False
    failing = spark.read.parquet(f"{result.rejected}/failing_rows").collect()
    assert [(r.g, r.v) for r in failing] == [("b", 500.0)]
    # The group value names the output; the files hold the other columns.
    assert _csv_rows(spark, f"{out}/a_file") == [("3.0",)]
    assert _csv_rows(spark, f"{out}/b_file") == [("2.0",)]
    assert os.path.exists(f"{out}/a_file/_SUCCESS")
    assert not os.listdir(f"{out}/_staging")


def test_several_checks_in_one_pass(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 50.0)], "k int, v double")
    rows = quality.run_checks(df, [
        quality.range_spec("v_within_0_10", "v", 0, 10),
        quality.max_below_spec("v_below_100", "v", 100),
        quality.non_empty_spec("has_rows"),
        quality.latest_row_spec("newest_within_0_100", "k", "v", 0, 100),
    ]).collect()
    got = {r.check: (r.n_rows, r.n_failed, r.passed) for r in rows}
    assert got == {
        "v_within_0_10": (3, 2, False),
        "v_below_100": (1, 0, True),
        "has_rows": (3, 0, True),
        "newest_within_0_100": (1, 0, True),
    }


def test_manifests_outlast_the_process_and_tell_what_is_published(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "out")
    checks = lambda o: quality.range_check(o["a"], "k_within_0_9", "k", 0, 9)
    run = lambda n, k: publish_if_valid(
        spark, {name: spark.range(n).selectExpr(f"{k} as k") for name in ("a", "b")}, {}, checks, out).published
    state = lambda: sorted((r.output, r.n_rows) for r in publish.current_outputs(spark, out).collect())
    assert state() == []
    assert run(3, 1) and state() == [("a", 3), ("b", 3)]
    monkeypatch.setattr(publish, "_PLACED_HERE", set())  # as after a restart
    assert not run(5, 99) and state() == [("a", 3), ("b", 3)]
    move = publish.move_path

    def stop_before_manifest(session, source, target):
        if source.endswith(publish.MANIFEST):
            raise KeyboardInterrupt
        move(session, source, target)

    monkeypatch.setattr(publish, "move_path", stop_before_manifest)
    with pytest.raises(KeyboardInterrupt):
        run(4, 2)
    monkeypatch.setattr(publish, "move_path", move)
    assert not run(5, 99) and state() == [("a", 4), ("b", 4)]
    assert len(_csv_rows(spark, f"{out}/a")) == 4 and not os.listdir(f"{out}/_staging")


def test_snapshots_replace_their_own_earlier_versions(spark, scratch):
    out = os.path.join(scratch, "out")
    for n in (1, 2, 3):
        publish.replace_snapshot(spark, spark.range(n), out, "s")
        assert spark.read.parquet(f"{out}/s").count() == n
    assert not os.path.exists(f"{out}/_history") and not glob.glob(f"{out}/_replaced/s/*")
