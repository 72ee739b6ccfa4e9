"""Daily weather landing batches: CSV folders partitioned by file version and run date.

A batch holds all stations' hourly rows of the day before its run date. The
landing header keeps the export's unit suffixes; reading normalizes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.sources.weather_export import MEASURES

# Landing header names (with units) for the columns that carry them.
UNIT_HEADERS = {
    "weather_code": "weather_code (wmo code)",
    "temperature_2m": "temperature_2m (°C)",
    "relative_humidity_2m": "relative_humidity_2m (%)",
    "cloudcover": "cloudcover (%)",
    "rain": "rain (mm)",
    "sunshine_duration": "sunshine_duration (s)",
    "windspeed_10m": "windspeed_10m (km/h)",
}
LANDING_COLUMNS = ["time", "weather_code", *MEASURES, "postal_code", "postal_prefix", "location_id", "city"]


class LandingBatchError(ValueError):
    """A requested landing batch is missing or empty."""


def write_landing_batch(rows: DataFrame, root: str, file_version: str) -> DataFrame:
    """Write station rows as one batch per run date (the day after each row's date).

    A rerun replaces only the run dates it writes (dynamic partition
    overwrite). Returns rows written per run date.
    """
    batched = rows.withColumns(
        {"file_version": F.lit(file_version), "run_date": F.date_add(F.to_date("time"), 1)}
    )
    out = batched.select(
        F.date_format("time", "yyyy-MM-dd'T'HH:mm").alias("time"),
        *[F.col(c).cast("string").alias(UNIT_HEADERS.get(c, c)) for c in LANDING_COLUMNS[1:]],
        "file_version",
        "run_date",
    )
    (
        out.sortWithinPartitions("run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("file_version", "run_date")
        .csv(root)
    )
    return batched.groupBy("run_date", "file_version").agg(F.count(F.lit(1)).alias("rows"))


def _run_dates(spark: SparkSession, root: str, file_version: str) -> list[dt.date]:
    """Run dates present for a version, from the folder names (no data scan)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/file_version={file_version}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    dates = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run_date="):
            dates.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(dates)


def read_landing_batch(
    spark: SparkSession, root: str, file_version: str, run_date: dt.date | None = None
) -> DataFrame:
    """Read one batch by version and run date, or the latest run date when none
    is given. A missing or empty batch raises :class:`LandingBatchError`."""
    dates = _run_dates(spark, root, file_version)
    if run_date is None:
        if not dates:
            raise LandingBatchError(f"no landing batch for version {file_version}")
        run_date = dates[-1]
    if run_date not in dates:
        raise LandingBatchError(f"no landing batch for version {file_version} and run date {run_date}")
    path = f"{root.rstrip('/')}/file_version={file_version}/run_date={run_date.isoformat()}"
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    batch = normalize_weather(raw).withColumns(
        {"file_version": F.lit(file_version), "run_date": F.lit(run_date)}
    )
    if batch.isEmpty():
        raise LandingBatchError(f"landing batch {file_version}/{run_date} is empty")
    return batch


def normalize_weather(raw: DataFrame) -> DataFrame:
    """Strip unit suffixes from headers, keep the expected columns and type them:
    times parsed, bad or ``NaN`` numbers as NULL, prefixes kept as text."""
    renamed = raw.toDF(*[_plain(c) for c in raw.columns])

    def number(c: str):
        v = F.col(c).try_cast("double")
        return F.nanvl(v, F.lit(None).cast("double"))

    return renamed.select(
        F.col("time").try_cast("timestamp_ntz").alias("time"),
        number("weather_code").cast("int").alias("weather_code"),
        *[number(m).alias(m) for m in MEASURES],
        "city",
        F.col("postal_code").cast("string").alias("postal_code"),
        F.col("postal_prefix").cast("string").alias("postal_prefix"),
        F.col("location_id").try_cast("bigint").alias("location_id"),
    )


def _plain(name: str) -> str:
    cut = name.find(" (")
    return name if cut < 0 else name[:cut]

