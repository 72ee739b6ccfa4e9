"""Questions over measured weather: buckets, daily rollups and date overlap with listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import rules as R
from skymart.functions.stats import combine_single_rows
from skymart.operators.gold import location_parts
from skymart.operators.quality import weather_row_failures


def measured_weather_bucket(silver_weather: DataFrame) -> DataFrame:
    """Each silver weather hour with its measured bucket (rain, then heat, then cold)."""
    return silver_weather.select(
        "time", "city", "rain", "temperature_2m", R.measured_bucket("rain", "temperature_2m").alias("measured_bucket")
    )


def measured_bucket_distribution(silver_weather: DataFrame) -> DataFrame:
    """Hours and percentage of all silver weather hours per measured bucket."""
    counts = measured_weather_bucket(silver_weather).groupBy("measured_bucket").agg(
        F.count(F.lit(1)).alias("hours")
    )
    # At most five rows, so a window over all of them is free.
    return counts.withColumn("percentage", F.lit(100.0) * F.col("hours") / F.sum("hours").over(Window.partitionBy()))


def measured_hazard_counts(silver_weather: DataFrame) -> DataFrame:
    """Hours of heat, cold and heavy rain counted independently (an hour may count twice)."""
    t, r = F.col("temperature_2m"), F.col("rain")
    return silver_weather.agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(t >= R.HEAT_C).alias("heat_hours"),
        F.count_if(t <= R.COLD_C).alias("cold_hours"),
        F.count_if(r > R.HEAVY_RAIN_MM).alias("heavy_rain_hours"),
    )


def daily_weather(silver_weather: DataFrame) -> DataFrame:
    """Per city and date: temperature mean, min and max, rain and sunshine totals, mean wind."""
    return silver_weather.groupBy("city", F.to_date("time").alias("date")).agg(
        F.avg("temperature_2m").alias("temperature_mean"),
        F.min("temperature_2m").alias("temperature_min"),
        F.max("temperature_2m").alias("temperature_max"),
        F.sum("rain").alias("rain_sum"),
        F.sum("sunshine_duration").alias("sunshine_sum"),
        F.avg("windspeed_10m").alias("wind_speed_mean"),
    )


def prefix_weather(silver_weather: DataFrame) -> DataFrame:
    """Rain total and mean temperature per ZIP prefix and date."""
    return (
        silver_weather.where(F.col("postal_prefix").isNotNull())
        .groupBy(F.col("postal_prefix").alias("zip_prefix"), F.to_date("time").alias("date"))
        .agg(F.sum("rain").alias("rain_sum"), F.avg("temperature_2m").alias("temperature_mean"))
    )


def listings_by_measured_weather(fact: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Listings per day and ZIP prefix, labelled with that prefix's measured daily bucket.

    Both sides are aggregated before the join, so each listing counts once and
    the join is between two small aggregates.
    """
    listings = (
        location_parts(fact)
        .where(F.col("zip_prefix").isNotNull())
        .groupBy(F.col("date_key").alias("date"), "zip_prefix")
        .agg(F.count(F.lit(1)).alias("listings_count"))
    )
    joined = listings.join(prefix_weather(silver_weather), ["date", "zip_prefix"], "left")
    return joined.select(
        "date",
        "zip_prefix",
        "listings_count",
        "rain_sum",
        "temperature_mean",
        R.measured_bucket("rain_sum", "temperature_mean").alias("measured_bucket"),
    )


def listings_by_station_day(fact: DataFrame, silver_weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Listings at each station's ZIP prefix per day, with the station city's weather.

    Each listing counts once. Of stations that share a prefix, the one with the
    smallest id takes its listings.
    """
    named = stations.groupBy(F.col("postal_prefix").alias("zip_prefix")).agg(F.min_by("city", "station_id").alias("city"))
    listings = (
        location_parts(fact)
        .join(named, "zip_prefix")
        .groupBy("city", F.col("date_key").alias("date"))
        .agg(F.count(F.lit(1)).alias("listings_count"), F.count_distinct("item_id").alias("unique_items"))
    )
    daily = daily_weather(silver_weather).select("city", "date", "rain_sum", "temperature_mean")
    return listings.join(daily, ["city", "date"], "left").select(
        "city",
        "date",
        "listings_count",
        "unique_items",
        "rain_sum",
        "temperature_mean",
        R.measured_bucket("rain_sum", "temperature_mean").alias("measured_bucket"),
    )


def demand_by_measured_weather(fact: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Listings of each product per day of exposure to each kind of measured weather.

    The exposure is the number of (ZIP prefix, date) pairs with that weather, with or
    without listings, on dates that have listings anywhere. A demand index of 1 means
    as many listings a day as the product has over all weather.
    """
    dates = fact.select(F.col("date_key").alias("date")).distinct()
    places = prefix_weather(silver_weather).join(dates, "date", "left_semi").select(
        "zip_prefix", "date", R.measured_bucket("rain_sum", "temperature_mean").alias("measured_bucket")
    )
    # At most one row per kind of weather.
    exposure = places.groupBy("measured_bucket").agg(F.count(F.lit(1)).alias("place_days"))
    exposure = exposure.agg(
        F.collect_list(F.struct("measured_bucket", "place_days")).alias("exposure"), F.sum("place_days").alias("all_days")
    )
    listings = (
        location_parts(fact)
        .where(F.col("product_type") != "Unknown")
        .groupBy("product_type", "zip_prefix", F.col("date_key").alias("date"))
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("price").alias("total_price"))
    )
    keys = ["product_type", "measured_bucket"]
    found = listings.join(places, ["zip_prefix", "date"]).groupBy(*keys).agg(
        F.sum("listings").alias("listings"), F.sum("total_price").alias("total_price")
    )
    products = found.groupBy("product_type").agg(F.sum("listings").alias("all_listings"))
    pairs = combine_single_rows(products, exposure).select("*", F.inline("exposure")).join(found, keys, "left")
    count = F.coalesce("listings", F.lit(0))
    return pairs.select(
        *keys,
        "place_days",
        count.alias("listings"),
        (count / F.col("place_days")).alias("listings_per_day"),
        (count / F.col("place_days") / (F.col("all_listings") / F.col("all_days"))).alias("demand_index"),
        (F.col("total_price") / F.col("listings")).alias("avg_price"),
    )


def weather_gaps(silver_weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Stretches of hours without a usable reading, per station city, to fetch again.

    An hour is usable if one of its rows passes the row checks of a weather load. The
    gaps lie between neighbouring usable hours, with the hours just outside the whole
    time range standing in at both ends.
    """
    hour_number = F.unix_date(F.to_date("time")) * F.lit(24).cast("bigint") + F.hour("time")
    hours = silver_weather.withColumn("hour", hour_number)
    cities = stations.select("city").distinct()
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    outside = combine_single_rows(cities, span).where(F.col("first").isNotNull())
    outside = outside.select("city", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("hour"))
    usable = hours.where(~weather_row_failures()).join(cities, "city", "left_semi").select("city", "hour").distinct()
    following = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    gaps = usable.unionByName(outside).withColumn("next", following).where(F.col("next") > F.col("hour") + 1)

    def wall_clock(hour):
        day = F.date_from_unix_date(F.floor(hour / 24).cast("int")).cast("timestamp_ntz")
        return day + F.make_dt_interval(F.lit(0), F.pmod(hour, F.lit(24)).cast("int"))

    return gaps.select(
        "city",
        wall_clock(F.col("hour") + 1).alias("gap_start"),
        wall_clock(F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("hour") - 1).alias("missing_hours"),
    )


def city_temperature(archive: DataFrame, temperature: str = "temperature_2m") -> DataFrame:
    """Stored row count and mean temperature (NULL and NaN ignored) per city."""
    return archive.groupBy("city").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(R.nan_to_null(temperature)).alias("avg_temperature"),
    )


def latest_observations(observations: DataFrame, n: int = 10, time_col: str = "time") -> DataFrame:
    """The ``n`` newest rows by observation time (a distributed top-n)."""
    return (
        observations.where(F.col(time_col).isNotNull())
        .orderBy(
            F.col(time_col).desc(),
            F.col("city").asc_nulls_last(),
            F.col("ingestion_timestamp").desc(),
            F.col("file_version").desc(),
        )
        .limit(n)
    )


def overlapping_dates(fact: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Calendar dates present in both listings and weather."""
    return fact.select(F.col("date_key").alias("date")).intersect(
        silver_weather.select(F.to_date("time").alias("date"))
    )


def join_coverage(fact: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Distinct dates on each side, their overlap and overlap as a percent of listing dates."""
    l_dates = fact.select(F.col("date_key").alias("date")).distinct().withColumn("l", F.lit(True))
    w_dates = silver_weather.select(F.to_date("time").alias("date")).distinct().withColumn("w", F.lit(True))
    both = l_dates.join(w_dates, "date", "full")
    counts = both.agg(
        F.count_if(F.col("l")).alias("listing_dates"),
        F.count_if(F.col("w")).alias("weather_dates"),
        F.count_if(F.col("l") & F.col("w")).alias("overlap_dates"),
    )
    return counts.withColumn(
        "coverage_percent",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("overlap_dates"), F.col("listing_dates")), F.lit(0.0)),
    )
