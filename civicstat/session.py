"""Session settings the reports rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the report jobs expect. The time zone fixes how zone-less
# timestamps print; the computations themselves do not depend on it.
# Adaptive execution sizes every shuffle from measured map output: start
# with many shuffle partitions (set spark.sql.shuffle.partitions from the
# cluster, e.g. a few times the total cores) and let AQE merge them into
# ~128 MB partitions, split skewed join partitions, and turn a join against
# a small measured side into a broadcast join.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reliable checkpoints, streaming progress and landed extracts all live
    below it, so they survive the loss of any executor. The folder comes
    from the session (``spark.checkpoint.dir`` or ``setCheckpointDir``); the
    library never invents one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared location "
        "(for example an object-store path) before running this job."
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/civicstat/{purpose}-{uuid.uuid4().hex[:12]}"
