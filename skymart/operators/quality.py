"""Data-quality checks returning (table_name, check_name, failures, passed) rows.

Row-level checks on one table share a single aggregation pass; the rows are
then unpivoted into one row per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.functions.stats import combine_single_rows

WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "cloudcover",
    "rain",
    "sunshine_duration",
    "windspeed_10m",
]
TEMPERATURE_RANGE = (-40.0, 50.0)

# Declared not-null columns of the gold tables, in declaration order.
GOLD_NOT_NULL = [
    ("fact_weather", "time"),
    ("fact_weather", "city"),
    ("fact_weather", "weather_code"),
    ("dim_city", "city"),
    ("dim_date", "date_time"),
    ("dim_date", "date"),
    ("dim_weather_code", "weather_code"),
    ("fact_listings", "item_id"),
    ("fact_listings", "date_key"),
    ("fact_listings", "price"),
    ("fact_listings", "product_type"),
    ("dim_product", "product_type"),
    ("dim_location", "location_name"),
    ("dim_seller", "feedback_score_bin"),
    ("dim_seller", "feedback_percentage_bin"),
    ("dim_marketplace", "marketplace_id"),
    ("dim_currency", "currency_code"),
    ("dim_condition", "condition_name"),
    ("dim_buying_option", "buying_option"),
]

# Declared unique columns of the gold dimensions.
GOLD_UNIQUE = [
    ("dim_city", "city"),
    ("dim_date", "date_time"),
    ("dim_weather_code", "weather_code"),
    ("dim_product", "product_type"),
    ("dim_location", "location_name"),
    ("dim_marketplace", "marketplace_id"),
    ("dim_currency", "currency_code"),
    ("dim_condition", "condition_name"),
    ("dim_buying_option", "buying_option"),
]


def _check_rows(counts: DataFrame, table_name: str, checks: Sequence[str]) -> DataFrame:
    """Unpivot a one-row frame of failure counts into one row per check."""
    long = counts.unpivot([], list(checks), "check_name", "failures")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def weather_row_failures() -> Column:
    """True for a row failing a row-level weather check (NaN counts as NULL, and
    rain that wasn't measured passes)."""
    t = R.nan_to_null("temperature_2m")
    lo, hi = TEMPERATURE_RANGE
    return (
        F.col("time").isNull()
        | F.col("weather_code").isNull()
        | t.isNull()
        | F.col("city").isNull()
        | ~t.between(lo, hi)
        | F.coalesce(R.nan_to_null("rain") < 0, F.lit(False))
    )


def validate_weather(df: DataFrame, table_name: str = "weather_observations") -> DataFrame:
    """Duplicate, missing and out-of-range checks of a weather load.

    Duplicates are rows beyond the first of each identical group, found with a
    grouped count (map-side combined, so a huge group of copies is cheap).
    """
    measures = [m for m in WEATHER_MEASURES if m in df.columns]
    normalized = df.select(
        *[R.nan_to_null(c).alias(c) if c in measures else F.col(c) for c in df.columns]
    )
    dupes = (
        normalized.groupBy(*normalized.columns)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("duplicate_rows"))
    )
    t = F.col("temperature_2m")
    lo, hi = TEMPERATURE_RANGE
    rows = normalized.agg(
        F.count_if(F.col("time").isNull()).alias("null_time"),
        F.count_if(F.col("weather_code").isNull()).alias("null_weather_code"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(t.isNotNull() & ~t.between(lo, hi)).alias("temperature_range"),
        F.count_if(F.col("rain") < 0).alias("negative_rain"),
    )
    checks = [
        "duplicate_rows",
        "null_time",
        "null_weather_code",
        "null_temperature",
        "null_city",
        "temperature_range",
        "negative_rain",
    ]
    return _check_rows(combine_single_rows(dupes, rows), table_name, checks)


class WeatherValidationError(ValueError):
    """Raised when a weather load fails its checks and quarantine is not enabled."""


def enforce_weather_checks(batch: DataFrame, quarantine: bool = True):
    """Gate a weather batch before anything is written.

    Returns ``(passing, quarantined)``. Failing rows (row checks) are split off
    and repeated rows load once. Without ``quarantine`` any failing check
    raises :class:`WeatherValidationError` and nothing is returned.
    """
    if not quarantine:
        failed = validate_weather(batch).where(~F.col("passed")).collect()
        if failed:
            detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in failed)
            raise WeatherValidationError(f"weather batch failed checks: {detail}")
        return batch, batch.limit(0)
    flagged = batch.withColumn("__bad", F.coalesce(weather_row_failures(), F.lit(True)))
    passing = flagged.where(~F.col("__bad")).drop("__bad").dropDuplicates()
    quarantined = flagged.where(F.col("__bad")).drop("__bad")
    return passing, quarantined


def check_not_null(tables: Mapping[str, DataFrame], declared=GOLD_NOT_NULL) -> DataFrame:
    """NULL counts of declared (table, column) pairs; one aggregation per table."""
    out = None
    by_table: dict[str, list[str]] = {}
    for t, c in declared:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "failures").select(
            F.lit(t).alias("table_name"), "column_name", F.col("failures").cast("bigint").alias("failures")
        )
        out = long if out is None else out.unionByName(long)
    return out.withColumn("passed", F.col("failures") == 0)


def check_unique(tables: Mapping[str, DataFrame], declared=GOLD_UNIQUE) -> DataFrame:
    """Number of distinct non-NULL values occurring more than once, per declared column."""
    out = None
    for t, c in declared:
        repeated = (
            tables[t].where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.count_if(F.col("__n") > 1).alias("failures"))
        )
        one = repeated.select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("failures").cast("bigint").alias("failures"),
            (F.col("failures") == 0).alias("passed"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def check_range(df: DataFrame, column: str, lo: float, hi: float, table_name: str, check_name: str) -> DataFrame:
    """Rows whose value is outside [lo, hi]; NULL passes."""
    c = F.col(column)
    counts = df.agg(F.count_if(c.isNotNull() & ~c.between(lo, hi)).alias("failures"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_sql(spark: SparkSession, name: str, query: str, table_name: str = "gold") -> DataFrame:
    """A user-written check: passes when ``query`` (Spark SQL over registered
    views) returns no rows; failures is the number of rows it returns."""
    counts = spark.sql(query).agg(F.count(F.lit(1)).alias("failures"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(name).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
