"""Command line for scheduled runs.

    python -m strata sales-refresh --customers PATH --sales PATH --root PATH
    python -m strata telemetry-refresh --readings PATH --root PATH
    python -m strata land-readings --source PATH --table PATH --checkpoint PATH
    python -m strata land-sales --source PATH --table PATH --checkpoint PATH
    python -m strata report NAME --folder PATH --out PATH

Each command starts (or joins) a Spark session; on a cluster, submit it with
``spark-submit -m strata ...`` settings as usual and set ``spark.checkpoint.dir``
to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.plans import customers, quality, refresh, runs, sales, staff, telemetry
from strata.session import use_job_settings
from strata.streaming import landing

REPORTS = {
    "daily_sales": sales.daily_sales_job,
    "customer_spending": sales.customer_spending_job,
    "enriched_sales": sales.enriched_sales_job,
    "telemetry_cleaned": telemetry.telemetry_cleaned_job,
    "hourly_device_stats": telemetry.hourly_device_stats_job,
    "maintenance_alerts": telemetry.maintenance_alerts_job,
    "quarantine_purchases": quality.quarantine_purchases_job,
    "quarantine_readings": telemetry.quarantine_readings_job,
    "sales_star_schema": sales.sales_star_schema_job,
}

QUERIES = {
    "run_log_stats": runs.run_log_stats_job,
    "latest_shopper_profile": customers.latest_shopper_profile_job,
    "department_salary_stats": staff.department_salary_stats_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("sales-refresh")
    p.add_argument("--customers", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--root", required=True)
    p = sub.add_parser("telemetry-refresh")
    p.add_argument("--readings", required=True)
    p.add_argument("--root", required=True)
    for name in ("land-readings", "land-sales"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS) + sorted(QUERIES))
    p.add_argument("--folder", required=True)
    p.add_argument("--out")
    args = parser.parse_args(argv)

    spark = use_job_settings(SparkSession.builder.appName(f"strata-{args.command}").getOrCreate())
    if args.command == "sales-refresh":
        refresh.sales_pipeline(spark, args.customers, args.sales, args.root)
    elif args.command == "telemetry-refresh":
        refresh.telemetry_pipeline(spark, args.readings, args.root)
    elif args.command == "land-readings":
        landing.land_readings_stream(spark, args.source, args.table, args.checkpoint)
    elif args.command == "land-sales":
        landing.land_sales_stream(spark, args.source, args.table, args.checkpoint)
    elif args.name in REPORTS:
        df = REPORTS[args.name](spark, args.folder, args.out) if args.out else REPORTS[args.name](spark, args.folder)
        print(f"{args.name}: {df.count()} rows")
    else:
        df = QUERIES[args.name](spark, args.folder)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
