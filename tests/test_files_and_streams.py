"""Real file round trips and stream restarts in fresh folders. File contents
(names, emails, sensor values, broken lines) are made up for the test."""

import json
import os

from pyspark.sql import functions as F
from strata.sources.tables import SelfOverwriteError, overwrite_table, read_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path, lines, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_writer_refuses_to_overwrite_its_input(spark, scratch):
    overwrite_table(spark.range(3), f"{scratch}/t")
    df = read_table(spark, f"{scratch}/t")
    try:
        overwrite_table(df.where(F.col("id") > 0), f"{scratch}/t")
        raised = False
    except SelfOverwriteError:
        raised = True
    assert raised and read_table(spark, f"{scratch}/t").count() == 3
