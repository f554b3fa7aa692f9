"""Reading and writing layer tables.

Tables are folders of Parquet files addressed by path (the format is a
parameter). A writer never replaces a table that the plan being written also
reads: Spark would delete the input before reading it. Versioned tables keep each
write in its own sub-folder and record every write in an append-only history, so
a merge can always write a new version next to the one it reads.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, TimestampType


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


#: Stored bytes of a source table per shuffle partition. Sorted rows take up to forty times their Parquet size.
BYTES_PER_PARTITION = 4 << 20
SHUFFLES_START_WITH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Adaptive execution joins partitions up to this size as shuffled, which is a tenth of their size when sorted.
JOINED_UP_TO = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table ``<folder>/<name>.parquet``.

    Shuffles of the session start with more partitions if the table is large, so
    that a task's share of a sort does not grow with the table. Adaptive
    execution joins partitions that turn out small, but not back to large ones.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    stored = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needed = stored // BYTES_PER_PARTITION
    if needed > int(spark.conf.get(SHUFFLES_START_WITH, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLES_START_WITH, str(needed))
        spark.conf.set(*JOINED_UP_TO)
    return table


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and from the root, so that two spellings of one folder are equal."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def input_paths(df: DataFrame) -> list[str]:
    """Root paths of the file relations a DataFrame's plan reads.

    Taken from the analysed plan's leaves (table folders, not their files), so
    the list stays small however many files a table has.
    """
    roots: list[str] = []
    try:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    except Exception:  # plans without an analysed JVM form (e.g. some streams)
        return roots
    while leaves.hasNext():
        leaf = leaves.next()
        try:
            paths = leaf.relation().location().rootPaths().iterator()
        except Exception:  # not a file relation
            continue
        while paths.hasNext():
            roots.append(_qualified(df.sparkSession, paths.next().toString()))
    return roots


class SelfOverwriteError(RuntimeError):
    """Raised when a write would replace a table its own plan reads."""


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    target = _qualified(df.sparkSession, path)
    for f in input_paths(df):
        if f == target or f.startswith(target + "/") or target.startswith(f + "/"):
            raise SelfOverwriteError(f"refusing to overwrite {path}: the plan being written reads {f}")


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``; refuses a path the plan reads."""
    refuse_self_overwrite(df, path)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it read back (lineage cut at the table)."""
    overwrite_table(df, path, fmt, partition_by)
    return read_table(df.sparkSession, path, fmt)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each partition folder together before a write.

    Otherwise every task writes a file into every folder. Adaptive execution
    splits folders that are too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                       reads_target: bool = False) -> None:
    """Dynamic partition overwrite: only partitions present in ``df`` are replaced.

    When ``df`` reads the partitions it replaces (``reads_target``), it is first
    written to a staging folder beside the table and the partitions are replaced
    from there; the staging folder, made by this call, is removed afterwards.
    Without rows there is nothing to replace, and the table stays as it is.
    """
    if reads_target:
        staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
        df.write.format(fmt).mode("overwrite").partitionBy(*partition_by).save(staging)
        if any(name.startswith(f"{partition_by[0]}=") for name in _list_names(df.sparkSession, staging)):
            replace_partitions(df.sparkSession.read.format(fmt).schema(df.schema).load(staging), path, partition_by, fmt)
        fs, jpath = _hadoop_fs(df.sparkSession, staging)
        fs.delete(jpath, True)
        return
    refuse_self_overwrite(df, path)
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


# --- versioned tables ----------------------------------------------------

HISTORY_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("timestamp", TimestampType(), False),
        StructField("operation", StringType(), False),
        StructField("operationParameters", MapType(StringType(), StringType()), True),
        StructField("path", StringType(), False),
    ]
)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    found = []
    for name in _list_names(spark, table):
        m = re.fullmatch(r"v(\d{6})", name)
        if m and _committed(spark, f"{table}/{name}"):
            found.append(int(m.group(1)))
    return sorted(found)


def _committed(spark: SparkSession, folder: str) -> bool:
    return "_SUCCESS" in _list_names(spark, folder)


def version_path(table: str, version: int) -> str:
    return f"{table}/v{version:06d}"


def read_version(spark: SparkSession, table: str, version: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The given version of a versioned table, the latest one by default."""
    found = versions(spark, table)
    if not found:
        raise FileNotFoundError(f"no committed version under {table}")
    v = found[-1] if version is None else version
    return read_table(spark, version_path(table, v), fmt)


def write_version(
    df: DataFrame,
    table: str,
    operation: str,
    parameters: dict[str, object] | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` as the next version of ``table`` and record it in the history.

    Earlier versions stay readable, so ``df`` may read the current version.
    Returns the new version number.
    """
    spark = df.sparkSession
    found = versions(spark, table)
    version = (found[-1] + 1) if found else 0
    path = version_path(table, version)
    overwrite_table(df, path, fmt, partition_by)
    record_write(spark, table, version, operation, parameters or {}, path)
    return version


def record_write(
    spark: SparkSession, table: str, version: int, operation: str, parameters: dict[str, object], path: str
) -> None:
    """Append one entry to the table's write history (one small JSON file per write)."""
    entry = {
        "version": version,
        "timestamp": _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"),
        "operation": operation,
        "operationParameters": {k: json.dumps(v) if not isinstance(v, str) else v for k, v in parameters.items()},
        "path": path,
    }
    fs, jpath = _hadoop_fs(spark, f"{table}/_history/{version:06d}.json")
    out = fs.create(jpath, True)
    try:
        out.write(bytearray((json.dumps(entry) + "\n").encode("utf-8")))
    finally:
        out.close()


def write_history(spark: SparkSession, table: str) -> DataFrame:
    """Every recorded write of a versioned table: version, time, operation, parameters."""
    schema = StructType([f if f.name != "timestamp" else StructField("timestamp", StringType()) for f in HISTORY_SCHEMA])
    raw = spark.read.schema(schema).json(f"{table}/_history")
    return raw.select(
        "version",
        F.to_timestamp("timestamp").alias("timestamp"),
        "operation",
        "operationParameters",
        "path",
    ).orderBy(F.desc("version"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names, types and nullability of a DataFrame, as rows (from its schema only)."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, nullable boolean")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a result; order them first for a top-n."""
    return df.limit(n)


def insert_values(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> None:
    """Multi-row ``INSERT INTO table (columns) VALUES ...`` with typed literals.

    Dates and timestamps are passed as ``datetime`` values and bound as typed
    parameters, so no text-to-date coercion is involved.
    """
    names = []
    args = {}
    for i, row in enumerate(rows):
        slots = []
        for j, v in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = v
            slots.append(f":{key}")
        names.append("(" + ", ".join(slots) + ")")
    spark.sql(f"INSERT INTO {table} ({', '.join(columns)}) VALUES {', '.join(names)}", args=args)
