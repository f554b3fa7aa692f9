"""Session settings the jobs rely on, and where jobs put the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes. Calendar dates and hour buckets are UTC, and
#: adaptive execution re-plans joins (broadcast only below a measured size),
#: coalesces small shuffle partitions and splits skewed join partitions. Long lists
#: of landing files are looked up by a few tasks, not by one task for every file.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings above on an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the job settings; for tests and local runs."""
    builder = SparkSession.builder.master(master).appName("strata")
    settings = dict(JOB_CONF)
    settings.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return use_job_settings(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need somewhere to write intermediate or layer tables and were not
    given a path put them below this folder. On a cluster it must be set by
    whoever starts the session: a machine-local folder would not survive a lost
    executor. Only a ``local[...]`` session without the setting gets a fresh
    local folder, which is then recorded on the session.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set on this session")
        folder = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
