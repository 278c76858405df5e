"""Reports kept current while extracts arrive as new files.

Each job is a Structured Streaming query over a folder of landed files read
with a declared schema. Progress (which files were consumed) and operator
state live in the checkpoint folder, so a restart resumes where the last run
stopped without reading a file twice or skipping one. Every micro-batch
replaces a small snapshot of the running result through a staging folder,
so readers never see a partial snapshot, and replaying a batch after a
failure rewrites the same snapshot.

Triggers default to ``availableNow``: consume everything that has arrived,
in bounded micro-batches, then stop; schedule the job to run again as files
keep coming, or pass ``processing_time`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicstat.plans import air_quality, waste
from civicstat.plans.audits import truncation_status
from civicstat.plans.vehicles import fuel_group_rows
from civicstat.operators import quality
from civicstat.operators.frames import literal_frame
from civicstat.operators.measures import share_of_total
from civicstat.sinks.paths import literal_path, new_zero_length_files, path_exists, scan_path
from civicstat.sinks.publish import Sink, publish_if_valid, replace_snapshot
from civicstat.sources.tables import last_complete_fiscal_year

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Declared schema of landed monthly tonnage files.
TONNAGE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("communitydistrict", T.StringType()),
        T.StructField("borough_id", T.StringType()),
        T.StructField("district_key", T.LongType()),
        *[
            T.StructField(c, T.DoubleType())
            for c in (waste.REFUSE, waste.PAPER, waste.MGP, *waste.ORGANICS_COLUMNS)
        ],
    ]
)

# Declared schema of the registration columns the vehicle counts read.
REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
    ]
)

# Declared schema of the measurement columns that tell which periods have data.
MEASUREMENT_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("MeasureID", T.IntegerType()),
        T.StructField("GeoType", T.StringType()),
        T.StructField("TimePeriodID", T.IntegerType()),
    ]
)

# Fixed schema of Spark's binaryFile source; only path is selected, so file
# contents are never read by the listing.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

DIVERSION_SUMS = "diversion_rate_sums"
EV_COUNTS = "electric_vehicles_registered_counts"
PERIODS_WITH_DATA = "air_quality_periods_with_data"
EXTRACT_AUDIT = "extract_row_audit"
EMPTY_EXTRACTS = "extract_row_audit_empty_files"


def _start(df: DataFrame, on_batch, checkpoint_dir: str, output_mode: str,
           processing_time: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def _file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_format: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


# -- diversion rate -------------------------------------------------------------

def diversion_sums(tonnage: DataFrame) -> DataFrame:
    """Running diverted and refuse tons per fiscal year and borough (all years kept)."""
    rows = waste.with_streams(tonnage)
    diverted = F.col("organics") + F.col("paper") + F.col("mgp")
    return rows.groupBy("fy", "borough").agg(
        F.sum(diverted).alias("diverted"), F.sum("refuse").alias("refuse")
    )


def rates_from_sums(sums: DataFrame, metadata: DataFrame,
                    first_fy: int = waste.FIRST_FISCAL_YEAR) -> DataFrame:
    """Diversion rate of the complete fiscal years from the running sums."""
    cutoff = last_complete_fiscal_year(metadata, waste.DATASET)
    rows = sums.where((F.col("fy") >= first_fy) & (F.col("fy") <= cutoff))
    rate = F.try_divide(F.col("diverted"), F.col("diverted") + F.col("refuse"))
    return rows.select("fy", "borough", rate.cast("double").alias("diversion_rate"))


def _diversion_checks(outputs: dict[str, DataFrame]) -> DataFrame:
    return quality.rule_checks(outputs["diversion_rate"], waste.DIVERSION_RATE_RULES)


def _diversion_violations(outputs: dict[str, DataFrame]) -> DataFrame:
    return quality.failing_rows(outputs["diversion_rate"], waste.DIVERSION_RATE_RULES)


def start_diversion_rate_stream(spark: SparkSession, source_dir: str,
                                metadata: DataFrame | Callable[[], DataFrame],
                                checkpoint_dir: str, out_dir: str,
                                schema: T.StructType = TONNAGE_SCHEMA, file_format: str = "parquet",
                                max_files_per_trigger: int | None = None,
                                processing_time: str | None = None) -> StreamingQuery:
    """Keep the borough diversion-rate report current as tonnage files arrive.

    The stateful aggregate holds one row per fiscal year and borough, so its
    state stays small however many rows arrive. After each batch the sums
    snapshot is replaced and the published CSV is rewritten only if the
    range check passes. Give ``metadata`` as a function where the stream runs
    on while that table is rewritten: each batch then reads it anew.
    """
    stream = _file_stream(spark, source_dir, schema, file_format, max_files_per_trigger)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        replace_snapshot(spark, batch, out_dir, DIVERSION_SUMS)
        sums = spark.read.parquet(f"{out_dir}/{DIVERSION_SUMS}")
        publish_if_valid(spark, {"diversion_rate": rates_from_sums(
                             sums, metadata() if callable(metadata) else metadata)},
                         {"diversion_rate": Sink("csv", ("fy", "borough"))},
                         _diversion_checks, out_dir, _diversion_violations, stable=True,
                         keep_history=False)

    return _start(diversion_sums(stream), on_batch, checkpoint_dir, "complete", processing_time)


def diversion_rate_stream_result(spark: SparkSession, out_dir: str, metadata: DataFrame) -> DataFrame:
    """The current report from the stream's latest snapshot."""
    return rates_from_sums(spark.read.parquet(f"{out_dir}/{DIVERSION_SUMS}"), metadata)


# -- distinct electric and gas-or-diesel vehicles ---------------------------------

def start_electric_vehicles_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                   out_dir: str, schema: T.StructType = REGISTRATION_SCHEMA,
                                   file_format: str = "parquet",
                                   max_files_per_trigger: int | None = None,
                                   processing_time: str | None = None,
                                   rocksdb_state: bool = True) -> StreamingQuery:
    """Keep distinct-VIN counts per fuel group current as registration files arrive.

    The (fuel group, vin) pairs already seen are streaming deduplication
    state, partitioned by key across the cluster, so a VIN seen again in a
    later file is not counted again. With ``rocksdb_state`` that state lives
    in RocksDB on local disk (set for the session before the first start;
    a checkpoint keeps the provider it was created with).
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = _file_stream(spark, source_dir, schema, file_format, max_files_per_trigger)
    pairs = fuel_group_rows(stream).dropDuplicates(["fuel_group", "vin"])
    counts = pairs.groupBy("fuel_group").agg(F.count(F.lit(1)).alias("vehicle_count"))

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        replace_snapshot(spark, batch, out_dir, EV_COUNTS)

    return _start(counts, on_batch, checkpoint_dir, "complete", processing_time)


def electric_vehicles_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/{EV_COUNTS}")
    return share_of_total(counts, "vehicle_count", "pct")


# -- periods that have air-quality data --------------------------------------------

def start_periods_with_data_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                                   out_dir: str, schema: T.StructType = MEASUREMENT_KEYS_SCHEMA,
                                   file_format: str = "parquet", max_files_per_trigger: int | None = None,
                                   processing_time: str | None = None) -> StreamingQuery:
    """Keep the summary of periods with data current as measurement files arrive.

    Its state is one row per measure, geography type and period. Reports on
    the newest period take the summary instead of scanning all measurements
    to find that period.
    """
    stream = _file_stream(spark, source_dir, schema, file_format, max_files_per_trigger)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        replace_snapshot(spark, batch, out_dir, PERIODS_WITH_DATA)

    return _start(air_quality.periods_with_data(stream), on_batch, checkpoint_dir, "complete",
                  processing_time)


def periods_with_data_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest summary: rows per measure, geography type and time period."""
    return spark.read.parquet(f"{out_dir}/{PERIODS_WITH_DATA}")


# -- rows per landed extract file ----------------------------------------------------

def _base_name(path_col: str) -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def start_extract_row_audit_stream(spark: SparkSession, landing_dir: str,
                                   checkpoint_dir: str, out_dir: str,
                                   glob: str = "*.json", max_files_per_trigger: int = 1000,
                                   processing_time: str | None = None) -> StreamingQuery:
    """Count rows per arriving JSON Lines extract file, listing empty files too.

    The stream lists files (path only; the listing never reads contents).
    Each micro-batch reads just its new files as text and counts their
    non-blank lines, one row object per line, without parsing the JSON; the
    counts are left-joined to the listing, so a file with no rows gets 0. Results are written per batch id, so a replayed batch rewrites
    its own rows (an earlier copy moves under ``_history``) and a restart
    counts no file twice. File scans skip zero-length files altogether, so
    each batch also looks for those that arrived since the newest one it
    remembers, and records only them.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select("path")
    )

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        # Only file names reach the driver, at most max_files_per_trigger of them.
        paths = [r["path"] for r in batch.collect()]
        if paths:
            listed = literal_frame(spark, [(p, scan_path(spark, p)) for p in paths],
                                   "path string, scanned_path string")
            counts = (
                spark.read.text([literal_path(p) for p in paths])
                .where(F.trim(F.col("value")) != "")
                .groupBy(F.col("_metadata.file_path").alias("scanned_path"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
            )
            n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
            result = listed.join(counts, "scanned_path", "left").select(
                _base_name("path").alias("file_name"), n.alias("n_rows"),
                truncation_status(n).alias("status"),
            )
            replace_snapshot(spark, result, f"{out_dir}/{EXTRACT_AUDIT}", f"batch={epoch_id}")
        seen = empty_extracts(spark, out_dir)
        since = seen.agg(F.max("modified")).first()[0] or 0
        found = literal_frame(spark, new_zero_length_files(spark, landing_dir, glob, since),
                              "path string, modified long")
        new = found.select(_base_name("path").alias("file_name"), "modified").join(
            seen, "file_name", "left_anti")
        replace_snapshot(spark, new, f"{out_dir}/{EMPTY_EXTRACTS}", f"batch={epoch_id}")

    return _start(files, on_batch, checkpoint_dir, "append", processing_time)


def empty_extracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows ``(file_name, modified)`` of the zero-length files recorded so far."""
    path, kinds = f"{out_dir}/{EMPTY_EXTRACTS}", "file_name string, modified long"
    if not path_exists(spark, path):
        return literal_frame(spark, [], kinds)
    return spark.read.schema(kinds).parquet(path).select("file_name", "modified")


def extract_row_audit_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per landed file so far, empty files included."""
    cols = ["file_name", "n_rows", "status"]
    if path_exists(spark, f"{out_dir}/{EXTRACT_AUDIT}"):
        counted = spark.read.parquet(f"{out_dir}/{EXTRACT_AUDIT}").select(*cols)
    else:  # only empty files have arrived so far
        counted = literal_frame(spark, [], "file_name string, n_rows long, status string")
    empty = empty_extracts(spark, out_dir).select(
        "file_name", F.lit(0).cast("long").alias("n_rows"), F.lit("empty").alias("status")).distinct()
    return counted.unionByName(empty.join(counted, "file_name", "left_anti"))
