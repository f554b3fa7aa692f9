"""Physical plan checks: pushdown, pruning, no Python in the hot path, no
single-partition window over a whole table."""

import re

from pyspark.sql import functions as F

from strata.functions import rounded_mean
from strata.plans import sales, staff, telemetry
from strata.session import use_job_settings
from strata.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, data_root):
    df = staff.hired_after(spark.read.parquet(f"{data_root}/sf0.001/staff.parquet"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(HireDate), GreaterThan(HireDate," in plan
    assert "ReadSchema: struct<EmployeeID:bigint,FirstName:string,LastName:string,Salary:decimal(10,2),HireDate:date>" \
        in plan


def test_reports_stay_on_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in [sales.daily_sales_job(spark, folder), telemetry.hourly_device_stats_job(spark, folder),
               staff.hire_order_neighbours_job(spark, folder)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_neighbours_window_is_partitioned(spark, data_root):
    df = staff.hire_order_neighbours(spark.read.parquet(f"{data_root}/sf0.001/staff.parquet"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the only un-partitioned window runs over the per-date edge table
    assert "Window [row_number()" in plan or "row_number" in plan
    assert "hashpartitioning(__bucket0" in plan


def test_dedup_uses_group_limit(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    plan = _plan(sales.survivors(sales.valid_purchases(raw)))
    assert "WindowGroupLimit" in plan


def test_readings_are_sorted_only_after_their_shuffle(spark, data_root):
    """A sort below the shuffle holds a whole file split in memory."""
    plan = _plan(telemetry.telemetry_cleaned(spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]


def test_shuffles_start_with_more_partitions_for_a_larger_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 1000)
    spark.range(20_000).write.parquet(f"{scratch}/numbers.parquet")
    before = spark.conf.get(tables.SHUFFLES_START_WITH, None)
    try:
        plan = _plan(tables.source_table(spark, scratch, "numbers").repartition("id"))
        assert int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\)", plan)[1]) >= 50
    finally:
        spark.conf.unset(tables.SHUFFLES_START_WITH) if before is None else spark.conf.set(tables.SHUFFLES_START_WITH, before)


def test_partitions_of_a_large_table_are_not_joined_to_large_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 100)
    spark.range(20_000).write.parquet(f"{scratch}/numbers.parquet")
    names = [tables.SHUFFLES_START_WITH, "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.unset(name)
    try:
        tables.source_table(spark, scratch, "numbers")
        assert spark.conf.get(names[1]) == "16m"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_cleaned_readings_of_an_hour_share_a_partition(spark, data_root):
    plan = _plan(telemetry.telemetry_cleaned(spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")))
    assert re.search(r"hashpartitioning\(device_id#\d+, __hour#\d+", plan)


def test_means_make_no_decimal_for_every_row(spark):
    plan = _plan(spark.range(9).groupBy("id").agg(rounded_mean(F.col("id").cast("double"))))
    assert "partial_sum" in plan
    assert not re.search(r"partial_sum\([^\n]*as decimal[^\n]*partial_count", plan)


def test_means_of_ordinary_sums_are_divided_as_longs(spark):
    plan = _plan(spark.range(9).groupBy("id").agg(rounded_mean(F.col("id").cast("double"))))
    assert re.search(r"abs\(\(\(sum\([^\n]*\* 1000000000\) \+ sum\(", plan)


def test_long_file_lists_take_few_tasks(spark, tmp_path):
    use_job_settings(spark)
    for i in range(100):
        (tmp_path / f"{i}.txt").write_text("line")
    spark.sparkContext.setJobGroup("lookup", "files")
    try:
        found = spark.read.text([f"{tmp_path}/{i}.txt" for i in range(100)])
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("lookup") for s in tracker.getJobInfo(job).stageIds]
        assert stages and all(tracker.getStageInfo(s).numTasks <= 64 for s in stages)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.count() == 100
