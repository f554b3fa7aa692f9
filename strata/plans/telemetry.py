"""The telemetry job: raw sensor readings -> cleaned readings -> hourly stats and alerts.

Layers:

* raw: ``readings``, one row per landed JSON line with ``file_name`` and ``landed_at``.
* cleaned: :func:`valid_readings` (typed, range-checked) and
  :func:`telemetry_cleaned` (Celsius, one row per device and timestamp).
* reporting: :func:`hourly_device_stats`, :func:`maintenance_alerts` and the
  per-device reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    celsius_to_fahrenheit,
    day_of,
    fahrenheit_to_celsius,
    hour_of,
    parse_exact_timestamp,
    rounded_mean,
)
from strata.operators import ROUTE, Rule, keep_latest, one_row, ordered_neighbours, route_by_rules, split_by_rules
from strata.operators.sketches import approx_quantiles
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import overwrite_table, read_table, source_table, write_and_read

#: Plausible ranges: temperature is an open interval in degrees Fahrenheit,
#: humidity a closed interval in percent.
TEMP_LOW_F, TEMP_HIGH_F = -50.0, 150.0
HUMIDITY_LOW, HUMIDITY_HIGH = 0.0, 100.0
LOW_BATTERY = 15

CLEANED_COLUMNS = ["device_id", "timestamp", "temperature_c", "humidity", "battery_level", "landed_at", "file_name"]
HOURLY_COLUMNS = ["device_id", "hour", "avg_temp_c", "avg_humidity", "min_battery_level", "readings_count"]


Bounds = tuple[float, float]


def _temp_ok(t: Column, bounds: Bounds = (TEMP_LOW_F, TEMP_HIGH_F)) -> Column:
    return t.isNotNull() & ~F.isnan(t) & (t > F.lit(bounds[0])) & (t < F.lit(bounds[1]))


def _humidity_ok(h: Column, bounds: Bounds = (HUMIDITY_LOW, HUMIDITY_HIGH)) -> Column:
    return h.isNotNull() & ~F.isnan(h) & (h >= F.lit(bounds[0])) & (h <= F.lit(bounds[1]))


def typed_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Readings with typed columns; values that do not parse are NULL, or fail the job if ``strict``."""
    battery = F.col("battery_level")
    return raw.select(
        "device_id",
        parse_exact_timestamp(F.col("timestamp"), strict=strict).alias("timestamp"),
        "temperature_f",
        "humidity",
        (battery.cast("int") if strict else battery.try_cast("int")).alias("battery_level"),
        "landed_at",
        "file_name",
    )


def reading_is_valid(typed: DataFrame, temperature_f: Bounds = (TEMP_LOW_F, TEMP_HIGH_F),
                     humidity: Bounds = (HUMIDITY_LOW, HUMIDITY_HIGH)) -> Column:
    return (
        F.col("device_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & _temp_ok(F.col("temperature_f"), temperature_f)
        & _humidity_ok(F.col("humidity"), humidity)
    )


def valid_readings(raw: DataFrame, temperature_f: Bounds = (TEMP_LOW_F, TEMP_HIGH_F),
                   humidity: Bounds = (HUMIDITY_LOW, HUMIDITY_HIGH), strict: bool = False) -> DataFrame:
    """Typed readings with a device, an exact timestamp and plausible values.

    Temperatures must lie between their bounds, humidity may also equal them.
    Battery is not checked: NULL and negative levels pass. NULL or NaN
    temperature or humidity fails.
    """
    typed = typed_readings(raw, strict)
    return typed.where(reading_is_valid(typed, temperature_f, humidity))


# Newest delivery first; the remaining columns make the survivor unique.
def cleaned_order() -> list:
    return [
        F.col("landed_at").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("temperature_c").desc_nulls_last(),
        F.col("humidity").desc_nulls_last(),
        F.col("battery_level").desc_nulls_last(),
    ]


def to_celsius(valid: DataFrame) -> DataFrame:
    return valid.select(
        "device_id",
        "timestamp",
        fahrenheit_to_celsius(F.col("temperature_f")).alias("temperature_c"),
        "humidity",
        "battery_level",
        "landed_at",
        "file_name",
    )


def latest_deliveries(readings: DataFrame) -> DataFrame:
    """One row per (device_id, timestamp) of valid readings in Celsius: the latest delivery.

    Rows are shuffled by device and hour, so the hub device that sends a tenth of
    all rows still spreads over many shuffle partitions, and hourly statistics find
    the rows of an hour side by side. Few readings are sent twice: rows are shuffled
    first and sorted once, since sorting before the shuffle too would hold every
    scanned file split in memory and drop little. Times are compared first, as
    numbers; device ids begin alike.
    """
    dealt = readings.withColumn("__hour", hour_of(F.col("timestamp"))).repartition("device_id", "__hour")
    return keep_latest(dealt, ["timestamp", "device_id", "__hour"], cleaned_order()).drop("__hour")


def telemetry_cleaned(raw: DataFrame, temperature_f: Bounds = (TEMP_LOW_F, TEMP_HIGH_F),
                      humidity: Bounds = (HUMIDITY_LOW, HUMIDITY_HIGH)) -> DataFrame:
    """Valid readings in Celsius, one row per (device_id, timestamp): the latest delivery."""
    return latest_deliveries(to_celsius(valid_readings(raw, temperature_f, humidity)))


def hourly_device_stats(cleaned: DataFrame) -> DataFrame:
    """Per device and UTC hour: rounded exact means, minimum battery, reading count."""
    return cleaned.groupBy("device_id", hour_of(F.col("timestamp")).alias("hour")).agg(
        rounded_mean(F.col("temperature_c"), 2).alias("avg_temp_c"),
        rounded_mean(F.col("humidity"), 2).alias("avg_humidity"),
        F.min("battery_level").alias("min_battery_level"),
        F.count(F.lit(1)).alias("readings_count"),
    )


def hourly_sorted(stats: DataFrame) -> DataFrame:
    return stats.orderBy("device_id", "hour")


def maintenance_alerts(cleaned: DataFrame, below: int = LOW_BATTERY) -> DataFrame:
    """Every cleaned reading with a battery level below ``below`` (NULL never alerts)."""
    return cleaned.where(F.col("battery_level") < below).select("device_id", "timestamp", "battery_level")


def alerts_sorted(alerts: DataFrame) -> DataFrame:
    return alerts.orderBy(F.col("device_id").asc(), F.col("timestamp").desc())


def device_last_seen(cleaned: DataFrame) -> DataFrame:
    """Per device: first and last reading time, battery at the last reading, count."""
    return cleaned.groupBy("device_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max_by("battery_level", "timestamp").alias("last_battery_level"),
        F.count(F.lit(1)).alias("readings"),
    )


def device_anomaly_counts(raw: DataFrame) -> DataFrame:
    """Per device: raw rows, rows failing validation, temperature spikes, dropped duplicates.

    One scan and two aggregates: cleaning keeps one valid row per device and time,
    so the others of that time are duplicates. Invalid rows share the NULL time.
    """
    typed = typed_readings(raw).where(F.col("device_id").isNotNull())
    t = F.col("temperature_f")
    spike = t.isNotNull() & ~F.isnan(t) & ((t <= F.lit(TEMP_LOW_F)) | (t >= F.lit(TEMP_HIGH_F)))
    at = F.when(reading_is_valid(typed), F.col("timestamp")).alias("__at")
    per_time = typed.groupBy("device_id", at).agg(F.count(F.lit(1)).alias("__rows"), F.count_if(spike).alias("__spikes"))
    total = lambda valid, n: F.coalesce(F.sum(F.when(F.col("__at").isNotNull() == valid, n)), F.lit(0))
    return per_time.groupBy("device_id").agg(
        F.sum("__rows").alias("raw_rows"),
        total(False, F.col("__rows")).alias("invalid_rows"),
        F.sum("__spikes").alias("spike_rows"),
        total(True, F.col("__rows") - 1).alias("duplicate_rows"),
    )


def readings_in_fahrenheit(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "device_id",
        "timestamp",
        "temperature_c",
        celsius_to_fahrenheit(F.col("temperature_c")).alias("temperature_f"),
    )


def daily_temperature_quantiles(cleaned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per device and UTC day: exact count, approximate median and 95th percentile.

    With ``accuracy`` 1000 the rank error is at most 0.1 % of the group size,
    ten times inside a 1 % bound, with a sketch a tenth of the default size.
    """
    q = approx_quantiles(F.col("temperature_c"), [0.5, 0.95], accuracy)
    out = cleaned.groupBy("device_id", day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("__q")
    )
    return out.select("device_id", "day", "readings", F.col("__q")[0].alias("temp_p50"), F.col("__q")[1].alias("temp_p95"))


def reporting_gaps(cleaned: DataFrame, min_gap_minutes: int = 60) -> DataFrame:
    """Stretches longer than ``min_gap_minutes`` between consecutive cleaned
    readings of one device: previous reading time, next reading time, minutes.

    Consecutive readings come from :func:`strata.operators.ordered_neighbours`
    over (device, timestamp), bucketed by device and day with the edge table
    windowed per device: the hub device that sends a tenth of all rows is spread
    over its days, and no window spans all devices.
    """
    points = cleaned.select("device_id", "timestamp", F.struct("device_id", "timestamp").alias("__point"))
    paired = ordered_neighbours(
        points,
        buckets=[F.col("device_id"), F.to_date("timestamp")],
        order=[F.col("device_id").asc_nulls_first(), F.col("timestamp").asc()],
        value="__point",
        prev_name="__prev",
        next_name="__next",
        default=F.lit(None).cast(points.schema["__point"].dataType),
        within=1,
    )
    prev_ts = F.col("__prev.timestamp")
    minutes = (F.unix_timestamp("timestamp") - F.unix_timestamp(prev_ts)) / 60
    return paired.where(
        (F.col("__prev.device_id") == F.col("device_id")) & (minutes > min_gap_minutes)
    ).select("device_id", prev_ts.alias("gap_start"), F.col("timestamp").alias("gap_end"),
             minutes.cast("double").alias("gap_minutes"))


def battery_swaps(cleaned: DataFrame, min_rise: int = 20) -> DataFrame:
    """Per device and UTC day: battery swaps, i.e. consecutive cleaned readings of
    the device where the level rises by at least ``min_rise`` points (batteries
    drain steadily and jump back towards 100 when swapped). Days without a swap
    are absent. Levels that are NULL or outside 0-100 are sensor faults: they are
    left out first, so the return from one is no swap and a swap across one counts.

    Uses the same (device, day)-bucketed neighbour operator as
    :func:`reporting_gaps`, so no device's history sits in one task.
    """
    points = cleaned.where(F.col("battery_level").between(0, 100)).select(
        "device_id", "timestamp", F.struct("device_id", "battery_level").alias("__point"))
    paired = ordered_neighbours(
        points,
        buckets=[F.col("device_id"), F.to_date("timestamp")],
        order=[F.col("device_id").asc_nulls_first(), F.col("timestamp").asc()],
        value="__point",
        prev_name="__prev",
        next_name="__next",
        default=F.lit(None).cast(points.schema["__point"].dataType),
        within=1,
    )
    level, prev_level = F.col("__point.battery_level"), F.col("__prev.battery_level")
    swaps = paired.where((F.col("__prev.device_id") == F.col("device_id")) & (level - prev_level >= min_rise))
    return swaps.groupBy("device_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("swaps"), F.max(level).alias("max_level_after_swap"))


def reading_rules() -> tuple[Rule, list[Rule]]:
    """(exclusive corrupt-line rule, ordered value rules) for raw readings."""
    ts = parse_exact_timestamp(F.col("timestamp"))
    t, h = F.col("temperature_f"), F.col("humidity")
    return Rule("corrupt_line", F.col("_corrupt_record").isNotNull()), [
        Rule("null_device_id", F.col("device_id").isNull()),
        Rule("bad_timestamp", ts.isNull()),
        Rule("temperature_out_of_range", ~F.coalesce(_temp_ok(t), F.lit(False))),
        Rule("humidity_out_of_range", ~F.coalesce(_humidity_ok(h), F.lit(False))),
    ]


def quarantine_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good raw rows, quarantined raw rows with ``reasons``)."""
    corrupt, rules = reading_rules()
    return split_by_rules(raw, rules, exclusive=corrupt)


def telemetry_reconciliation(raw: DataFrame, cleaned: DataFrame, alerts: DataFrame | None = None,
                             below: int = LOW_BATTERY) -> DataFrame:
    """Row counts per layer. Without an ``alerts`` table the alert count comes from
    the cleaned rows in the same pass that counts them."""
    alert_rows = (alerts.select(F.count(F.lit(1))) if alerts is not None
                  else cleaned.select(F.count(F.when(F.col("battery_level") < below, True))))
    return one_row(
        raw.sparkSession,
        raw_rows=raw.select(F.count(F.lit(1))),
        silver_rows=cleaned.select(F.count(F.lit(1))),
        alert_rows=alert_rows,
    ).select(
        "raw_rows",
        F.col("raw_rows").alias("bronze_rows"),
        "silver_rows",
        (F.col("raw_rows") - F.col("silver_rows")).alias("filtered_rows"),
        (F.col("alert_rows") > 0).alias("alerts_exist"),
    )


# --------------------------------------------------------------------------
# jobs over the named tables of a folder


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return source_table(spark, folder, "readings")


def valid_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings that pass the range checks."""
    return valid_readings(_readings(spark, folder))


def telemetry_cleaned_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the cleaned telemetry table; returns it read back."""
    out = out or fresh_dir(spark, "telemetry_cleaned")
    return write_and_read(telemetry_cleaned(_readings(spark, folder)), out)


def hourly_device_stats_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the hourly device statistics; returns them read back by device and hour."""
    out = out or fresh_dir(spark, "hourly_device_stats")
    stats = hourly_device_stats(telemetry_cleaned(_readings(spark, folder)))
    return hourly_sorted(write_and_read(hourly_sorted(stats), out))


def maintenance_alerts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the low-battery alerts; returns them by device, newest first."""
    out = out or fresh_dir(spark, "maintenance_alerts")
    alerts = maintenance_alerts(telemetry_cleaned(_readings(spark, folder)))
    return alerts_sorted(write_and_read(alerts_sorted(alerts), out))


def device_last_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading, last battery level and count per device."""
    return device_last_seen(telemetry_cleaned(_readings(spark, folder)))


def device_anomaly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, invalid, spike and duplicate rows per device."""
    return device_anomaly_counts(_readings(spark, folder))


def readings_in_fahrenheit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings converted back to Fahrenheit."""
    return readings_in_fahrenheit(telemetry_cleaned(_readings(spark, folder)))


def approx_device_temperature_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median and 95th percentile per device."""
    return daily_temperature_quantiles(telemetry_cleaned(_readings(spark, folder)))


def device_reporting_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than an hour between a device's consecutive readings."""
    return reporting_gaps(telemetry_cleaned(_readings(spark, folder)))


def daily_battery_swaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Battery swaps per device and day."""
    return battery_swaps(telemetry_cleaned(_readings(spark, folder)))


def quarantine_readings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the good-rows and quarantine tables in one pass (partitions
    ``_route=good`` and ``_route=quarantine`` of ``out``); returns the quarantine."""
    out = out or fresh_dir(spark, "readings_quarantine")
    raw = _readings(spark, folder)
    corrupt, rules = reading_rules()
    routed = route_by_rules(raw, rules, exclusive=corrupt)
    overwrite_table(routed, out, partition_by=[ROUTE])
    written = spark.read.schema(routed.schema).parquet(out)
    return written.where(F.col(ROUTE) == "quarantine").select(*raw.columns, "reasons")


def telemetry_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per telemetry layer and whether alerts exist."""
    raw = _readings(spark, folder)
    return telemetry_reconciliation(raw, telemetry_cleaned(raw))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

VALID_READINGS_SQL = r"""
SELECT device_id,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
       temperature_f, humidity, CAST(battery_level AS INTEGER) AS battery_level,
       make_timestamp(epoch_us(landed_at)) AS landed_at, file_name
FROM readings
WHERE device_id IS NOT NULL
  AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND temperature_f IS NOT NULL AND NOT isnan(temperature_f) AND temperature_f > -50 AND temperature_f < 150
  AND humidity IS NOT NULL AND NOT isnan(humidity) AND humidity >= 0 AND humidity <= 100
"""

TELEMETRY_CLEANED_SQL = f"""
SELECT device_id, "timestamp", temperature_c, humidity, battery_level, landed_at, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp" ORDER BY landed_at DESC NULLS LAST,
           file_name DESC NULLS LAST, temperature_c DESC NULLS LAST, humidity DESC NULLS LAST,
           battery_level DESC NULLS LAST) AS rn
  FROM (SELECT device_id, "timestamp", round((temperature_f - 32) * 5 / 9, 2) AS temperature_c, humidity,
               battery_level, landed_at, file_name FROM ({VALID_READINGS_SQL}) v) c
) WHERE rn = 1
"""

# Means are computed exactly in integer hundredths and rounded half away from zero.
HOURLY_DEVICE_STATS_SQL = f"""
SELECT device_id, hour,
       CAST(sign(tt) * ((2 * abs(tt) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_temp_c,
       CAST(sign(th) * ((2 * abs(th) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_humidity,
       min_battery_level, n AS readings_count
FROM (
  SELECT device_id, date_trunc('hour', "timestamp") AS hour,
         sum(CAST(round(temperature_c * 100) AS BIGINT)) AS tt,
         sum(CAST(round(humidity * 100) AS BIGINT)) AS th,
         min(battery_level) AS min_battery_level, count(*) AS n
  FROM ({TELEMETRY_CLEANED_SQL}) c GROUP BY 1, 2
)
"""

MAINTENANCE_ALERTS_SQL = f"""
SELECT device_id, "timestamp", battery_level FROM ({TELEMETRY_CLEANED_SQL}) c WHERE battery_level < 15
"""

DEVICE_LAST_SEEN_SQL = f"""
SELECT device_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       arg_max(battery_level, "timestamp") AS last_battery_level, count(*) AS readings
FROM ({TELEMETRY_CLEANED_SQL}) c GROUP BY 1
"""

READINGS_IN_FAHRENHEIT_SQL = f"""
SELECT device_id, "timestamp", temperature_c, temperature_c * 9 / 5 + 32 AS temperature_f
FROM ({TELEMETRY_CLEANED_SQL}) c
"""

DEVICE_ANOMALY_COUNTS_SQL = f"""
WITH r AS (
  SELECT device_id, temperature_f, humidity,
         CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM readings WHERE device_id IS NOT NULL
), flagged AS (
  SELECT device_id,
         (ts IS NOT NULL AND temperature_f IS NOT NULL AND NOT isnan(temperature_f) AND temperature_f > -50
          AND temperature_f < 150 AND humidity IS NOT NULL AND NOT isnan(humidity) AND humidity >= 0
          AND humidity <= 100) AS ok,
         (temperature_f IS NOT NULL AND NOT isnan(temperature_f)
          AND (temperature_f <= -50 OR temperature_f >= 150)) AS spike
  FROM r
), kept AS (SELECT device_id, count(*) AS k FROM ({TELEMETRY_CLEANED_SQL}) c GROUP BY 1)
SELECT f.device_id, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ok) AS invalid_rows,
       count(*) FILTER (WHERE spike) AS spike_rows,
       count(*) FILTER (WHERE ok) - coalesce(any_value(kept.k), 0) AS duplicate_rows
FROM flagged f LEFT JOIN kept ON f.device_id = kept.device_id
GROUP BY f.device_id
"""

QUARANTINE_READINGS_SQL = r"""
SELECT * FROM (
  SELECT *, CASE WHEN _corrupt_record IS NOT NULL THEN ['corrupt_line'] ELSE list_filter([
      CASE WHEN device_id IS NULL THEN 'null_device_id' END,
      CASE WHEN NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_timestamp' END,
      CASE WHEN NOT coalesce(temperature_f IS NOT NULL AND NOT isnan(temperature_f) AND temperature_f > -50
                AND temperature_f < 150, false) THEN 'temperature_out_of_range' END,
      CASE WHEN NOT coalesce(humidity IS NOT NULL AND NOT isnan(humidity) AND humidity >= 0
                AND humidity <= 100, false) THEN 'humidity_out_of_range' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM (SELECT device_id, "timestamp", temperature_f, humidity, battery_level, file_name,
               make_timestamp(epoch_us(landed_at)) AS landed_at, _corrupt_record FROM readings)
) WHERE len(reasons) > 0
"""

TELEMETRY_RECONCILIATION_SQL = f"""
SELECT (SELECT count(*) FROM readings) AS raw_rows, (SELECT count(*) FROM readings) AS bronze_rows,
       (SELECT count(*) FROM ({TELEMETRY_CLEANED_SQL}) c) AS silver_rows,
       (SELECT count(*) FROM readings) - (SELECT count(*) FROM ({TELEMETRY_CLEANED_SQL}) c) AS filtered_rows,
       (SELECT count(*) FROM ({MAINTENANCE_ALERTS_SQL}) a) > 0 AS alerts_exist
"""

DEVICE_REPORTING_GAPS_SQL = f"""
SELECT device_id, prev_ts AS gap_start, "timestamp" AS gap_end,
       CAST(epoch("timestamp") - epoch(prev_ts) AS DOUBLE) / 60 AS gap_minutes
FROM (SELECT device_id, "timestamp", lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS prev_ts
      FROM ({TELEMETRY_CLEANED_SQL}) c)
WHERE prev_ts IS NOT NULL AND (epoch("timestamp") - epoch(prev_ts)) / 60 > 60
"""

DAILY_BATTERY_SWAPS_SQL = f"""
SELECT device_id, CAST("timestamp" AS DATE) AS day, count(*) AS swaps, max(battery_level) AS max_level_after_swap
FROM (SELECT device_id, "timestamp", battery_level,
             lag(battery_level) OVER (PARTITION BY device_id ORDER BY "timestamp") AS prev_level
      FROM ({TELEMETRY_CLEANED_SQL}) c WHERE battery_level BETWEEN 0 AND 100)
WHERE battery_level - prev_level >= 20
GROUP BY 1, 2
"""
