"""Profiles of the raw inputs: column types and NULLs, numeric spread, frequent
values, time ranges, locations, rain, and the readiness of the inputs for the
business questions. Each profile is one or a few aggregation passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.functions.stats import combine_single_rows, exact_median

# Columns the listing questions need in the bronze listing table.
LISTING_REQUIRED = [
    "collection_timestamp",
    "product_type",
    "price",
    "currency",
    "seller_feedback_percentage",
    "seller_feedback_score",
    "item_location",
    "shipping_cost",
    "free_shipping",
    "condition",
    "buying_options",
    "title_length",
    "item_id",
    "marketplace_id",
]

# Columns the weather questions need in a station export header (with units).
WEATHER_REQUIRED = [
    "time",
    "weather_code (wmo code)",
    "temperature_2m (°C)",
    "relative_humidity_2m (%)",
    "cloudcover (%)",
    "rain (mm)",
    "sunshine_duration (s)",
    "windspeed_10m (km/h)",
]


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, and type and NULL count per column, in table order (one pass)."""
    spark = df.sparkSession
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(names)],
    )
    meta = spark.createDataFrame(
        [(c, i + 1, f.dataType.simpleString(), f"__null_{i}") for i, (c, f) in enumerate(zip(names, df.schema.fields))],
        "column_name string, position int, data_type string, __key string",
    )
    long = counts.unpivot(["__rows"], [f"__null_{i}" for i in range(len(names))], "__key", "null_count")
    return meta.join(long, "__key").select(
        "column_name", "position", "data_type", F.col("null_count").cast("bigint"), F.col("__rows").alias("row_count")
    )


def _numeric_profile(values: DataFrame, measure: str, column: str) -> DataFrame:
    v = R.nan_to_null(column)
    clean = values.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = clean.agg(
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
        F.stddev_samp("v").alias("stddev_value"),
    )
    median = exact_median(clean, [], "v", "median_value")
    return combine_single_rows(stats, median).select(
        F.lit(measure).alias("measure"),
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
        (F.col("max_value") - F.col("min_value")).alias("range_value"),
    )


def profile_numeric(items: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Min, max, mean, exact median, sample stddev and range per (measure, frame, column)."""
    out = None
    for measure, frame, column in items:
        one = _numeric_profile(frame, measure, column)
        out = one if out is None else out.unionByName(one)
    return out


def _frequencies(frame: DataFrame, column: str, k: int) -> DataFrame:
    value = F.col(column).cast("string")
    total = frame.agg(F.count(F.lit(1)).alias("__total"))
    counts = frame.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_count"))
    top = counts.orderBy(F.desc("count"), F.asc("value")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("value"))))
    return combine_single_rows(ranked, total, distinct).select(
        F.lit(column).alias("column_name"),
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        (F.lit(100.0) * F.col("count") / F.col("__total")).alias("percentage"),
        "distinct_count",
    )


def profile_frequencies(items: Sequence[tuple[DataFrame, str]], k: int = 10) -> DataFrame:
    """Distinct count and the k most frequent non-NULL values per (frame, column),
    with their percentage of all rows (NULL rows count only in the total)."""
    out = None
    for frame, column in items:
        one = _frequencies(frame, column, k)
        out = one if out is None else out.unionByName(one)
    return out


def profile_time_range(items: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Earliest and latest time and whole 24-hour periods between them."""
    out = None
    for name, frame, column in items:
        one = frame.agg(F.min(column).alias("earliest"), F.max(column).alias("latest")).select(
            F.lit(name).alias("table_name"),
            "earliest",
            "latest",
            F.timestamp_diff("DAY", F.col("earliest"), F.col("latest")).cast("bigint").alias("days_elapsed"),
        )
        out = one if out is None else out.unionByName(one)
    return out


ZIP_PATTERN = r"[0-9]{3}\*\*"


def profile_locations(listings: DataFrame, column: str = "item_location", k: int = 10) -> DataFrame:
    """Distinct locations, distinct masked ZIP patterns (the first per value), the
    k most frequent patterns, and rows whose location is dictionary text."""
    loc = F.col(column)
    rows = listings.select(loc.alias("loc"), F.regexp_substr(loc, F.lit(ZIP_PATTERN)).alias("pattern"))
    summary_counts = rows.agg(
        F.count_distinct("loc").alias("distinct_locations"),
        F.count_distinct("pattern").alias("distinct_patterns"),
        F.count_if(F.col("loc").startswith("{")).alias("dict_rows"),
    )
    summary = summary_counts.select(
        F.lit("summary").alias("kind"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("bigint").alias("rows"),
        "distinct_locations",
        "distinct_patterns",
        "dict_rows",
    )
    counts = rows.where(F.col("pattern").isNotNull()).groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc("pattern")]
    top = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    patterns = top.select(
        F.lit("pattern").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        F.col("pattern").alias("value"),
        "rows",
        F.lit(None).cast("bigint").alias("distinct_locations"),
        F.lit(None).cast("bigint").alias("distinct_patterns"),
        F.lit(None).cast("bigint").alias("dict_rows"),
    )
    return summary.unionByName(patterns)


def profile_precipitation(silver_weather: DataFrame) -> DataFrame:
    """Rain range, mean, exact median, and hours with any and with heavy rain."""
    rain = silver_weather.select(R.nan_to_null("rain").alias("rain")).where(F.col("rain").isNotNull())
    stats = rain.agg(
        F.min("rain").alias("min_rain"),
        F.max("rain").alias("max_rain"),
        F.avg("rain").alias("mean_rain"),
        F.count_if(F.col("rain") > 0).alias("wet_hours"),
        F.count_if(F.col("rain") > R.HEAVY_RAIN_MM).alias("heavy_hours"),
    )
    median = exact_median(rain, [], "rain", "median_rain")
    return combine_single_rows(stats, median).select(
        "min_rain", "max_rain", "mean_rain", "median_rain", "wet_hours", "heavy_hours"
    )


def header_columns(export_lines: DataFrame) -> DataFrame:
    """(file_name, column_name) for every column in each export file's header line."""
    header = export_lines.where(F.col("line").startswith("time,"))
    first = header.groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
    return first.select("file_name", F.explode(F.split("line", ",")).alias("column_name"))


def schema_coverage(
    spark: SparkSession,
    listing_columns: Sequence[str],
    export_lines: DataFrame,
    listing_required: Sequence[str] = LISTING_REQUIRED,
    weather_required: Sequence[str] = WEATHER_REQUIRED,
) -> DataFrame:
    """Required columns present or missing per dataset, with the dataset's coverage.

    Listing columns come from the table schema; a weather column is present
    when every export file's header has it.
    """
    required = spark.createDataFrame(
        [("listings", c) for c in listing_required] + [("weather", c) for c in weather_required],
        "dataset string, column_name string",
    )
    listing_present = spark.createDataFrame(
        [(c,) for c in listing_columns], "column_name string"
    ).select(F.lit("listings").alias("dataset"), "column_name", F.lit(True).alias("present"))
    headers = header_columns(export_lines)
    files = headers.agg(F.count_distinct("file_name").alias("__files"))
    weather_present = (
        headers.groupBy("column_name")
        .agg(F.count_distinct("file_name").alias("__seen"))
        .transform(lambda seen: combine_single_rows(seen, files))
        .where(F.col("__seen") == F.col("__files"))
        .select(F.lit("weather").alias("dataset"), "column_name", F.lit(True).alias("present"))
    )
    present = listing_present.unionByName(weather_present)
    flagged = required.join(present, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )
    w = Window.partitionBy("dataset")
    return flagged.withColumn(
        "coverage_percent",
        F.lit(100.0) * F.count_if(F.col("present")).over(w) / F.count(F.lit(1)).over(w),
    )


def readiness_score(coverage: DataFrame, join_cov: DataFrame) -> DataFrame:
    """Quality score, compatibility score and a verdict for the inputs.

    Quality is 100, less 5 per missing required column, less half the join
    coverage shortfall below 50, clamped to 0-100. Compatibility is the mean of
    the datasets' coverage. Both at least 80 is Ready; both at least 60 needs
    minor adjustments; otherwise major work.
    """
    per_dataset = coverage.groupBy("dataset").agg(
        F.count_if(~F.col("present")).alias("missing"), F.first("coverage_percent").alias("cov")
    )
    totals = per_dataset.agg(F.sum("missing").alias("missing"), F.avg("cov").alias("compatibility_score"))
    jc = F.col("coverage_percent")
    shortfall = F.when(jc < 50, F.lit(0.5) * (F.lit(50.0) - jc)).otherwise(F.lit(0.0))
    raw = F.lit(100.0) - F.lit(5.0) * F.col("missing") - shortfall
    scored = combine_single_rows(totals, join_cov.select("coverage_percent")).select(
        F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)).alias("quality_score"),
        F.col("compatibility_score").cast("double").alias("compatibility_score"),
    )
    q, c = F.col("quality_score"), F.col("compatibility_score")
    return scored.withColumn(
        "readiness",
        F.when((q >= 80) & (c >= 80), "Ready")
        .when((q >= 60) & (c >= 60), "Needs Minor Adjustments")
        .otherwise("Needs Major Work"),
    )


def quality_findings(coverage: DataFrame, join_cov: DataFrame, bucket_distribution: DataFrame) -> DataFrame:
    """Prioritised findings: missing columns (high), join coverage under 50 (medium)
    and hours of unknown measured weather (low)."""
    missing = coverage.where(~F.col("present")).select(
        F.lit("high").alias("priority"),
        F.lit("missing_column").alias("kind"),
        F.concat_ws(".", "dataset", "column_name").alias("subject"),
        F.lit(None).cast("double").alias("metric"),
    )
    low_cov = join_cov.where(F.col("coverage_percent") < 50).select(
        F.lit("medium").alias("priority"),
        F.lit("low_join_coverage").alias("kind"),
        F.lit("dates").alias("subject"),
        F.col("coverage_percent").cast("double").alias("metric"),
    )
    unknown = bucket_distribution.where(F.col("measured_bucket") == "Unknown").select(
        F.lit("low").alias("priority"),
        F.lit("unknown_weather").alias("kind"),
        F.lit("measured_bucket").alias("subject"),
        F.col("hours").cast("double").alias("metric"),
    )
    return missing.unionByName(low_cov).unionByName(unknown)
