"""Hourly device statistics maintained on the reading stream.

Native stateful streaming: of each device's readings with one timestamp the latest
delivery within the watermark counts, and these are aggregated in one-hour
event-time windows. An hour is emitted once the watermark passes its end, so each
hour is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rounded_mean
from strata.plans import telemetry


def hourly_stats_stream(raw_stream: DataFrame, delay: str = "3 days") -> DataFrame:
    # The largest struct is the row that the batch job keeps: the latest delivery first.
    delivery = F.struct("landed_at", "file_name", "temperature_c", "humidity", "battery_level")
    # Reading times are whole seconds, so a window of one second is one reading time.
    cleaned = (
        telemetry.to_celsius(telemetry.valid_readings(raw_stream))
        .withWatermark("timestamp", delay)
        .groupBy("device_id", F.window("timestamp", "1 second").alias("second"))
        .agg(F.max(delivery).alias("kept"))
    )
    agg = cleaned.groupBy("device_id", F.window(F.window_time("second"), "1 hour").alias("w")).agg(
        rounded_mean(F.col("kept.temperature_c"), 2).alias("avg_temp_c"),
        rounded_mean(F.col("kept.humidity"), 2).alias("avg_humidity"),
        F.min("kept.battery_level").alias("min_battery_level"),
        F.count(F.lit(1)).alias("readings_count"),
    )
    return agg.select("device_id", F.col("w.start").alias("hour"), "avg_temp_c", "avg_humidity",
                      "min_battery_level", "readings_count")


def run_hourly_stats(raw_stream: DataFrame, table: str, checkpoint: str, delay: str = "3 days") -> None:
    query = (
        hourly_stats_stream(raw_stream, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
