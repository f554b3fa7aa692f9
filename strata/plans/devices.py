"""Device health: how long batteries will last, and readings unlike the device's others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.windows import ordered_neighbours
from strata.plans.telemetry import LOW_BATTERY, TELEMETRY_CLEANED_SQL, telemetry_cleaned
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read

#: A level rising by so many points means a new battery.
NEW_BATTERY_RISE = 20
#: Slower drains, in points per day, give no forecast.
LEAST_DRAIN = 0.000001


def battery_forecast(cleaned: DataFrame, alert_level: int = LOW_BATTERY) -> DataFrame:
    """Per device, a straight line through its present battery's levels and the days until it meets ``alert_level``.

    Rises are found within (device, day), then each device's latest one is joined
    back; the line comes from mergeable sums over days since that rise, so no
    device's history sits in one task. Levels that are NULL or outside 0-100 are
    left out first. ``cleaned`` is read twice: give a written table.
    """
    levels = cleaned.where(F.col("battery_level").between(0, 100)).select("device_id", "timestamp", "battery_level")
    paired = ordered_neighbours(
        levels, buckets=[F.col("device_id"), F.to_date("timestamp")], order=[F.col("timestamp").asc()],
        value="battery_level", prev_name="__prev", next_name="__next", default=F.lit(None).cast("int"), within=1)
    swapped = F.when(F.col("battery_level") - F.col("__prev") >= NEW_BATTERY_RISE, F.col("timestamp"))
    present = paired.groupBy("device_id").agg(F.coalesce(F.max(swapped), F.min("timestamp")).alias("since"))
    days = (F.unix_timestamp("timestamp") - F.unix_timestamp("since")) / 86400
    used = levels.join(present, "device_id").where(F.col("timestamp") >= F.col("since")).withColumn("__days", days)
    fitted = used.groupBy("device_id").agg(
        F.first("since").alias("since"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        (F.lit(0.0) - F.regr_slope("battery_level", "__days")).alias("drain_per_day"),
        F.regr_intercept("battery_level", "__days").alias("__level"),
        F.max("__days").alias("__last"),
    )
    level_now = F.col("__level") - F.col("drain_per_day") * F.col("__last")
    left = F.when(F.col("drain_per_day") >= LEAST_DRAIN, (level_now - alert_level) / F.col("drain_per_day"))
    return fitted.select("device_id", "since", "last_seen", "readings", "drain_per_day", left.alias("days_left"))


def temperature_outliers(cleaned: DataFrame, limit: int = 3) -> DataFrame:
    """Readings more than ``limit`` standard deviations from their own device's mean.

    Cleaned temperatures have two decimals, so sums over whole hundredths are
    exact: a reading at exactly the limit is no outlier, in whatever order the
    rows come, and a device with equal values has none. ``cleaned`` is read twice:
    give a written table.
    """
    hundredths = F.round(F.col("temperature_c") * 100).cast("decimal(10,0)")
    sums = cleaned.groupBy(F.col("device_id").alias("__device")).agg(
        F.count(F.lit(1)).cast("decimal(12,0)").alias("__n"),
        F.sum(hundredths).cast("decimal(18,0)").alias("__sum"),
        F.sum(hundredths * hundredths).cast("decimal(24,0)").alias("__squares"),
    )
    # Deviation and spread, both times the number of readings.
    off = F.col("__n") * hundredths - F.col("__sum")
    spread = F.col("__n") * F.col("__squares") - F.col("__sum") * F.col("__sum")
    joined = cleaned.join(sums, F.col("device_id") == F.col("__device")).withColumns({"__off": off.cast("decimal(18,0)"), "__spread": spread})
    far = joined.where((F.col("__spread") > 0) & (F.col("__off") * F.col("__off") > F.col("__spread") * (limit * limit)))
    return far.select(
        "device_id", "timestamp", "temperature_c",
        (F.col("__sum").cast("double") / F.col("__n").cast("double") / 100).alias("device_mean_c"),
        (F.col("__off").cast("double") / F.sqrt(F.col("__spread").cast("double"))).alias("deviation"))


# --------------------------------------------------------------------------
# jobs


def _written_readings(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return write_and_read(telemetry_cleaned(source_table(spark, folder, "readings")), fresh_dir(spark, "telemetry_cleaned"))


def battery_life_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days until each device's present battery reaches the alert level."""
    return battery_forecast(_written_readings(spark, folder))


def device_temperature_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are unusual for their device."""
    return temperature_outliers(_written_readings(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

BATTERY_FORECAST_SQL = f"""
WITH r AS (
  SELECT device_id, "timestamp", battery_level, lag(battery_level) OVER (PARTITION BY device_id ORDER BY "timestamp") AS was
  FROM ({TELEMETRY_CLEANED_SQL}) c WHERE battery_level BETWEEN 0 AND 100
), s AS (SELECT device_id, coalesce(max("timestamp") FILTER (battery_level - was >= 20), min("timestamp")) AS since FROM r GROUP BY 1),
f AS (
  SELECT device_id, since, max("timestamp") AS last_seen, count(*) AS readings,
         CASE WHEN count(*) > 1 THEN 0 - regr_slope(battery_level, (epoch("timestamp") - epoch(since)) / 86400) END AS drain_per_day,
         avg(battery_level) AS level, avg((epoch("timestamp") - epoch(since)) / 86400) AS middle
  FROM r JOIN s USING (device_id) WHERE "timestamp" >= since GROUP BY 1, 2
)
SELECT device_id, since, last_seen, readings, drain_per_day,
       CASE WHEN drain_per_day >= 0.000001
            THEN (level - drain_per_day * ((epoch(last_seen) - epoch(since)) / 86400 - middle) - 15) / drain_per_day END AS days_left
FROM f
"""

TEMPERATURE_OUTLIERS_SQL = f"""
WITH c AS MATERIALIZED ({TELEMETRY_CLEANED_SQL}),
d AS (SELECT device_id, avg(temperature_c) AS device_mean_c, stddev_pop(temperature_c) AS spread FROM c GROUP BY 1)
SELECT device_id, "timestamp", temperature_c, device_mean_c, (temperature_c - device_mean_c) / spread AS deviation
FROM c JOIN d USING (device_id) WHERE spread > 1e-9 AND abs(temperature_c - device_mean_c) > 3.000000001 * spread
"""
