"""Even time series from irregular sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.windows import ordered_neighbours
from strata.plans.telemetry import TELEMETRY_CLEANED_SQL, telemetry_cleaned
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read

SLOT_MINUTES = 15
#: Longer runs of empty slots stay empty.
LONGEST_FILLED = 4


def device_slots(cleaned: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Mean temperature and humidity and the number of readings per device and slot of ``minutes``."""
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("timestamp") / (minutes * 60)) * (minutes * 60))
    return cleaned.groupBy("device_id", start.alias("slot_start")).agg(
        F.avg("temperature_c").alias("temperature_c"), F.avg("humidity").alias("humidity"), F.count(F.lit(1)).alias("readings"))


def filled_series(slots: DataFrame, minutes: int = SLOT_MINUTES, longest: int = LONGEST_FILLED) -> DataFrame:
    """Add the empty slots of short gaps, on the straight line between the slots around them.

    A gap has a device's readings on both sides and ``longest`` empty slots at
    most; its rows have 0 ``readings``. Each slot looks up the device's next one
    within the day, and over its end through one row per day, so a device that
    sends a large share of all rows is spread over its days. ``slots`` is read
    twice: give a written table.
    """
    here = F.struct("slot_start", "temperature_c", "humidity")
    valued = slots.withColumn("__here", here)
    paired = ordered_neighbours(
        valued, buckets=[F.col("device_id"), F.to_date("slot_start")], order=[F.col("slot_start").asc()],
        value="__here", prev_name="__prev", next_name="__next", default=F.lit(None).cast(valued.schema["__here"].dataType), within=1)
    steps = (F.unix_timestamp("__next.slot_start") - F.unix_timestamp("slot_start")) / (minutes * 60)
    last = F.when(steps <= longest + 1, steps - 1).otherwise(0).cast("int")
    rows = paired.withColumns({"__steps": steps, "__step": F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0))))})
    on_line = lambda c: F.when(F.col("__step") == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"__next.{c}") - F.col(c)) * F.col("__step") / F.col("__steps")).alias(c)
    return rows.select(
        "device_id",
        F.timestamp_seconds(F.unix_timestamp("slot_start") + F.col("__step") * (minutes * 60)).alias("slot_start"),
        on_line("temperature_c"), on_line("humidity"),
        F.when(F.col("__step") == 0, F.col("readings")).otherwise(0).alias("readings"))


def regular_sensor_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-hour series of every device."""
    use_job_settings(spark)
    slots = device_slots(telemetry_cleaned(source_table(spark, folder, "readings")))
    return filled_series(write_and_read(slots, fresh_dir(spark, "device_slots")))


#: Reference SQL (DuckDB) for the same result.
REGULAR_SERIES_SQL = f"""
WITH s AS (
  SELECT device_id, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS slot, avg(temperature_c) AS t, avg(humidity) AS h, count(*) AS n
  FROM ({TELEMETRY_CLEANED_SQL}) c GROUP BY 1, 2
), p AS (
  SELECT *, lead(slot) OVER w AS slot2, lead(t) OVER w AS t2, lead(h) OVER w AS h2 FROM s WINDOW w AS (PARTITION BY device_id ORDER BY slot)
), g AS (SELECT *, (epoch(slot2) - epoch(slot)) / 900 AS steps FROM p)
SELECT device_id, slot AS slot_start, t AS temperature_c, h AS humidity, n AS readings FROM g
UNION ALL
SELECT device_id, slot + k * INTERVAL 15 MINUTE, t + (t2 - t) * k / steps, h + (h2 - h) * k / steps, 0
FROM g, range(1, 5) r(k) WHERE steps BETWEEN 2 AND 5 AND k < steps
"""
