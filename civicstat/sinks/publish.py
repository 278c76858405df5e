"""Check-gated, all-or-nothing publishing of report outputs.

A report's outputs are first materialized as reliable checkpoints, so the
rows that are checked are exactly the rows that are written and a lost
executor does not force a recomputation with different tie-breaks. Checks
run on the materialized rows; only their few result rows reach the driver.
If every check passes, each output is written into a fresh staging folder
and then moved into place, so readers never see a half-written output. The
output it replaces is moved (not deleted) under ``_history/<name>/<run>``, and
a manifest of what each run published is kept under ``_manifests``.
When a check fails nothing is written and earlier outputs stay untouched.

Moves use the Hadoop FileSystem of the output location. They are atomic on
HDFS-like stores; on object stores a move is a copy, which still never
exposes a partial output under the published name.
"""

from __future__ import annotations

import datetime
import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import quality
from civicstat.operators.frames import literal_frame
from civicstat.sinks.files import write_csv, write_csv_by_group, write_geojson
from civicstat.sinks.paths import (
    list_dirs,
    mark_complete,
    move_path,
    path_exists,
    read_text,
    remove_empty_dir,
    remove_tree,
    write_text,
)

log = logging.getLogger(__name__)

# Names of a run's manifest while outputs move, and of the folder that keeps manifests.
MANIFEST, MANIFESTS = "_manifest.json", "_manifests"

# Published paths this process placed, so a superseded snapshot that this
# same process wrote can be removed instead of kept.
_PLACED_HERE: set[str] = set()


@dataclass(frozen=True)
class Sink:
    """How an output is written: ``csv`` (sorted by ``sort_by``, its key), ``geojson`` or ``parquet``."""

    kind: str = "csv"
    sort_by: tuple[str, ...] = ()


@dataclass
class PublishResult:
    published: bool
    checks: list = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    rejected: str | None = None


def materialize(outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Reliable checkpoint of each output (in the session's checkpoint folder)."""
    return {name: df.checkpoint(eager=True) for name, df in outputs.items()}


def write_output(df: DataFrame, path: str, sink: Sink) -> None:
    if sink.kind == "csv":
        write_csv(df, path, sink.sort_by)
    elif sink.kind == "geojson":
        write_geojson(df, path)
    elif sink.kind == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown sink kind {sink.kind!r}")


def manifest(run_id: str, counts: dict[str, int | None]) -> str:
    """One JSON line for each output of a run: its name, number of rows, run and time."""
    when = datetime.datetime.now(datetime.UTC).isoformat(timespec="microseconds")
    return "\n".join(json.dumps({"output": name, "n_rows": n, "run": run_id, "published_at": when})
                     for name, n in counts.items())


def finish_stopped_runs(spark: SparkSession, out_dir: str, names: Iterable[str]) -> None:
    """Finish the moves of earlier runs that stopped while they replaced any of ``names``.

    A run writes its manifest into its staging folder before its first move,
    so a folder that still has one belongs to a run that stopped halfway.
    Moving the rest too leaves all of that run's outputs published together.
    """
    for run_id in list_dirs(spark, f"{out_dir}/_staging"):
        folder = f"{out_dir}/_staging/{run_id}"
        if path_exists(spark, f"{folder}/{MANIFEST}"):
            lines = read_text(spark, f"{folder}/{MANIFEST}").splitlines()
            if {json.loads(line)["output"] for line in lines} & set(names):
                for name in list_dirs(spark, folder):
                    place(spark, f"{folder}/{name}", out_dir, name, run_id)
                move_path(spark, f"{folder}/{MANIFEST}", f"{out_dir}/{MANIFESTS}/{run_id}.json")
                remove_empty_dir(spark, folder)


def place(spark: SparkSession, path: str, out_dir: str, name: str, run_id: str,
          history: str = "_history") -> None:
    """Move a staged output to its published name, and what it replaces to ``history``."""
    if path_exists(spark, f"{out_dir}/{name}"):
        move_path(spark, f"{out_dir}/{name}", f"{out_dir}/{history}/{name}/{run_id}")
    move_path(spark, path, f"{out_dir}/{name}")


def swap_in(spark: SparkSession, staged: dict[str, str], out_dir: str, run_id: str,
            keep_history: bool = True, counts: dict[str, int] | None = None) -> list[str]:
    """Move staged outputs, each at ``_staging/<run>/<name>``, to their published names.

    If the process stops between two moves, the next run that publishes any
    of the outputs finishes them first (:func:`finish_stopped_runs`).

    A replaced output is moved under ``_history/<name>/<run>``, and the run's
    manifest with the outputs' row ``counts`` under ``_manifests``. Without
    ``keep_history`` an output that this process itself placed earlier is
    removed once the new one is in place, and no manifest is kept, so a stream
    replacing its snapshot every micro-batch does not pile up files. The
    run's staging folder, created by this run and empty once its outputs have
    moved, is removed afterwards.
    """
    finish_stopped_runs(spark, out_dir, staged)
    folder, written = f"{out_dir}/_staging/{run_id}", []
    if staged:
        write_text(spark, f"{folder}/{MANIFEST}", manifest(run_id, {
            name: (counts or {}).get(name) for name in staged}))
    for name, path in staged.items():
        target = f"{out_dir}/{name}"
        if not keep_history and target in _PLACED_HERE:
            place(spark, path, out_dir, name, run_id, "_replaced")
            remove_tree(spark, f"{out_dir}/_replaced/{name}/{run_id}")
        else:
            place(spark, path, out_dir, name, run_id)
        _PLACED_HERE.add(target)
        written.append(target)
    if staged and keep_history:
        move_path(spark, f"{folder}/{MANIFEST}", f"{out_dir}/{MANIFESTS}/{run_id}.json")
    elif staged:
        remove_tree(spark, f"{folder}/{MANIFEST}")
    remove_empty_dir(spark, folder)
    return written


def current_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows ``(output, n_rows, run, published_at)`` of what is published in ``out_dir`` now."""
    kinds = "output string, n_rows long, run string, published_at string"
    if not path_exists(spark, f"{out_dir}/{MANIFESTS}"):
        return literal_frame(spark, [], kinds)
    log = spark.read.schema(kinds).json(f"{out_dir}/{MANIFESTS}")
    newest = F.max_by(F.struct("n_rows", "run", "published_at"), "published_at").alias("newest")
    return log.groupBy("output").agg(newest).select("output", "newest.*")


def publish_if_valid(spark: SparkSession, outputs: dict[str, DataFrame], sinks: dict[str, Sink],
                     checks: Callable[[dict[str, DataFrame]], DataFrame | None], out_dir: str,
                     violations: Callable[[dict[str, DataFrame]], DataFrame] | None = None,
                     derive: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
                     stable: bool = False, keep_history: bool = True) -> PublishResult:
    """Materialize, check, and publish all outputs together, or none of them.

    ``derive`` adds outputs computed from the materialized ones (a summary
    of a published layer), so both describe exactly the same rows. On
    failure nothing is published: every row that violates a check
    (``violations``; all rows of the outputs where a job defines none) is
    written below ``_rejected/<run>``, and that folder is logged and returned.
    An output without rows always fails, so an unreadable as-of date or an
    empty download never replaces good figures. ``stable`` outputs are read from files that no
    longer change (a snapshot) and are not checkpointed again. Without
    ``keep_history`` an output this process published earlier is replaced
    outright (see :func:`swap_in`).
    """
    keep = (lambda o: o) if stable else materialize
    ready = keep(outputs)
    if derive is not None:
        ready = {**ready, **keep(derive(ready))}
    finish_stopped_runs(spark, out_dir, ready)
    run_id = uuid.uuid4().hex[:12]
    present = [quality.non_empty_check(df, f"{name}_has_rows") for name, df in ready.items()]
    own = checks(ready)
    results = quality.combine([*([own.select(*quality.CHECK_COLUMNS)] if own is not None else []),
                               *present]).collect()
    if not all(r["passed"] for r in results):
        rejected = f"{out_dir}/_rejected/{run_id}"
        failing = {"failing_rows": violations(ready)} if violations is not None else ready
        for name, df in failing.items():
            df.write.parquet(f"{rejected}/{name}")
        log.error("checks failed, nothing published: %s; failing rows are in %s",
                  [r.asDict() for r in results if not r["passed"]], rejected)
        return PublishResult(False, results, rejected=rejected)
    staged = {}
    for name, df in ready.items():
        path = f"{out_dir}/_staging/{run_id}/{name}"
        write_output(df, path, sinks.get(name, Sink()))
        staged[name] = path
    counts = {name: r["n_rows"] for name in ready for r in results if r["check"] == f"{name}_has_rows"}
    return PublishResult(True, results, swap_in(spark, staged, out_dir, run_id, keep_history, counts))


def replace_snapshot(spark: SparkSession, df: DataFrame, out_dir: str, name: str,
                     sink: Sink = Sink("parquet")) -> str:
    """Write ``df`` as the new version of ``out_dir/name`` without exposing a partial write.

    The version it supersedes is dropped if this process wrote it, and kept
    under ``_history`` otherwise.
    """
    run_id = uuid.uuid4().hex[:12]
    path = f"{out_dir}/_staging/{run_id}/{name}"
    write_output(df, path, sink)
    return swap_in(spark, {name: path}, out_dir, run_id, keep_history=False)[0]


def publish_valid_groups(spark: SparkSession, table: DataFrame, group: str,
                         checks: Callable[[DataFrame], DataFrame], name_of: Callable[[str], str],
                         sink: Sink, out_dir: str) -> PublishResult:
    """Check each group of ``table`` on its own and publish the passing groups.

    ``checks`` returns one row per group with columns ``group`` and
    ``passed``. The verdicts stay in Spark: passing groups are kept with a
    semi-join and written by one partitioned CSV write (the group value goes
    into the output name, not the file); each group's folder is then moved
    to ``name_of(value)``. A failing group's earlier output is left
    untouched, and its rows are written below ``_rejected/<run>``.
    """
    ready = table.checkpoint(eager=True)
    verdicts = checks(ready).checkpoint(eager=True)
    failed = verdicts.where(~F.col("passed"))
    any_failed = not failed.isEmpty()
    run_id = uuid.uuid4().hex[:12]
    rejected = f"{out_dir}/_rejected/{run_id}" if any_failed else None
    if any_failed:
        failed.write.parquet(f"{rejected}/failed_groups")
        ready.join(failed.select(group), group, "left_semi").write.parquet(
            f"{rejected}/failing_rows")
    root = f"{out_dir}/_staging/{run_id}/_groups"
    passing = verdicts.where(F.col("passed")).select(group)
    rows = ready.join(passing, group, "left_semi")
    write_csv_by_group(rows, root, group, sink.sort_by)
    staged, counts = {}, {name_of(r[group]): r["count"] for r in rows.groupBy(group).count().collect()}
    for folder in list_dirs(spark, root):
        value = unquote(folder.split("=", 1)[1])
        mark_complete(spark, f"{root}/{folder}")
        name = name_of(value)
        staged[name] = f"{out_dir}/_staging/{run_id}/{name}"
        move_path(spark, f"{root}/{folder}", staged[name])
    # The write's own leftovers (its root marker), all made by this call.
    remove_tree(spark, root)
    written = swap_in(spark, staged, out_dir, run_id, counts=counts)
    if any_failed:
        log.error("groups failed their checks and were not published; see %s", rejected)
    return PublishResult(not any_failed, written=written, rejected=rejected)
