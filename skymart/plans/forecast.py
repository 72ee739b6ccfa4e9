"""Forecast daily listings per product from past listings and the weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.stats import combine_single_rows



def weather_by_day(silver_weather: DataFrame) -> DataFrame:
    """date, warmth (mean temperature) and wetness (share of hours with rain) of each day."""
    return silver_weather.groupBy(F.to_date("time").alias("date")).agg(
        F.avg("temperature_2m").alias("warmth"), F.avg((F.col("rain") > 0).cast("double")).alias("wetness")
    )


def _calendar(spark, first: dt.date, days: int) -> DataFrame:
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))


def forecast_demand(fact: DataFrame, silver_weather: DataFrame, first: dt.date, start: dt.date, days: int) -> DataFrame:
    """Expected listings of each product on each of ``days`` days from ``start``.

    Each product gets a regression of its daily listings on warmth and wetness, fitted on the
    days from ``first`` up to ``start``. It needs five sums per product, which Spark adds up where the
    listings are. Slopes are halved towards zero (a ridge of the size of the data), so a
    product that doesn't care for the weather is forecast near its mean. Days without
    listings count as zero, days without weather as average ones. Listings from ``start``
    on never enter a forecast.

    Returns product_type, date, listings (what the fact has, 0 if nothing) and forecast, for
    each known product but 'Unknown' that was listed before ``start``.
    """
    spark, past = fact.sparkSession, (start - first).days
    weather = _calendar(spark, first, past + days).join(weather_by_day(silver_weather), "date", "left")
    learnt = weather.where(F.col("date") < F.lit(start))
    scale = learnt.agg(
        *[f(name).alias(f"{name}_{label}") for name in ("warmth", "wetness") for label, f in (("mean", F.avg), ("spread", F.stddev_pop))]
    )

    def standard(name: str) -> Column:
        spread = F.col(f"{name}_spread")
        return F.when(spread > 0, F.coalesce((F.col(name) - F.col(f"{name}_mean")) / spread, F.lit(0.0))).otherwise(0.0).alias(name)

    features = combine_single_rows(weather, scale).select("date", standard("warmth"), standard("wetness"))
    known = (F.col("date_key") < F.lit(start)) & (F.col("date_key") >= F.lit(first)) & (F.col("product_type") != "Unknown")
    daily = fact.groupBy("product_type", F.col("date_key").alias("date")).agg(F.count("*").alias("listings"))
    together = features.where(F.col("date") < F.lit(start)).agg(F.avg(F.col("warmth") * F.col("wetness")).alias("both"))
    sums = daily.withColumn("date_key", F.col("date")).where(known).join(features, "date").groupBy("product_type").agg(
        *[(F.sum(F.col("listings") * F.col(x) if x else F.col("listings")) / past).alias(f"y_{x or 'mean'}") for x in ("", "warmth", "wetness")]
    )
    # The two slopes solve [[2, both], [both, 2]] * slopes = [y_warmth, y_wetness]: features have
    # variance 1, and the ridge adds another 1.
    slopes = combine_single_rows(sums, together).withColumn("det", 4 - F.col("both") ** 2)
    slopes = slopes.select(
        "product_type",
        "y_mean",
        ((2 * F.col("y_warmth") - F.col("both") * F.col("y_wetness")) / F.col("det")).alias("by_warmth"),
        ((2 * F.col("y_wetness") - F.col("both") * F.col("y_warmth")) / F.col("det")).alias("by_wetness"),
    )
    # One row per coming day and product: the days are a short list, kept in an array.
    coming = features.where(F.col("date") >= F.lit(start)).agg(F.collect_list(F.struct("date", "warmth", "wetness")).alias("days"))
    each = combine_single_rows(slopes, coming).select("*", F.explode("days").alias("day")).select("*", "day.*")
    forecast = F.col("y_mean") + F.col("by_warmth") * F.col("warmth") + F.col("by_wetness") * F.col("wetness")
    return each.join(daily, ["product_type", "date"], "left").select(
        "product_type", "date", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), F.greatest(forecast, F.lit(0.0)).alias("forecast")
    )
