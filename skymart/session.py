"""Session settings, table loading and the shared scratch location.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage, visible to every
executor). A local session without that setting gets a fresh temporary folder,
which is only ever done in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of one warehouse snapshot, each a Parquet dataset named <table>.parquet.
TABLES = [
    "listing_snapshots",
    "search_pages",
    "listing_csv_lines",
    "weather_observations",
    "weather_export_lines",
    "weather_stations",
    "search_terms",
    "postal_prefixes",
    "location_keys",
]

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app: str = "skymart", **conf) -> SparkSession:
    """A session with the settings the operators assume (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a snapshot folder."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new temporary
    folder is created and registered as the checkpoint folder; on a cluster the
    setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="skymart-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    root = scratch_root(spark)
    return f"{root.rstrip('/')}/skymart/{label}-{uuid.uuid4().hex[:12]}"
