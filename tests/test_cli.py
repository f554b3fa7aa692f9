"""The command line runs jobs on the active session."""

from strata.__main__ import main


def test_report_command_writes_the_report(spark, data_root, scratch, capsys):
    main(["report", "daily_sales", "--folder", f"{data_root}/sf0.001", "--out", f"{scratch}/daily"])
    assert "daily_sales:" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/daily").count() > 0


def test_query_command_shows_rows(spark, data_root, capsys):
    main(["report", "run_log_stats", "--folder", f"{data_root}/sf0.001"])
    assert "pipeline_name" in capsys.readouterr().out
