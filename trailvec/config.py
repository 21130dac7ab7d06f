"""Session settings and shared locations.

Jobs never invent machine-local folders: written outputs go under the
folder named by ``spark.trailvec.outputDir`` (falling back to the SQL
warehouse), and lineage cuts go to the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.trailvec.outputDir"

# Settings a job relies on; AQE re-plans joins at run time (broadcast only
# behind its measured size, split skewed partitions of hot keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Checkpoint files of DataFrames that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "trailvec",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for release tables, corpora and exported vectors."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/trailvec"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the output root only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(output_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def input_key(data_dir: str) -> str:
    """A short name for a folder of tables, for outputs that continue from run to run."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
