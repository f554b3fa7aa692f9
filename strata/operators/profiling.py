"""Profiles of text columns that come without declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_date_formats, parse_exact_timestamp


def type_tests(value: Column) -> dict[str, Column]:
    """Whether a text is exactly a value of each type, narrowest type first."""
    whole = value.rlike(r"^[+-]?\d+\z")
    return {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"),
        "date": parse_date_formats(value, ["yyyy-MM-dd"]).isNotNull(),
        "timestamp": parse_exact_timestamp(value).isNotNull(),
        "boolean": value.isin("true", "false"),
    }


def profile_columns(table: DataFrame) -> DataFrame:
    """Per text column: the narrowest type that fits every present value, missing values and distinct values.

    NULL and empty text are missing. A column without a present value is a string.
    All values count: they shrink to one row per column and distinct value, merged
    before the shuffle, and only those rows are tested.
    """
    names = table.columns
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.nullif(F.col(f"`{name}`").cast("string"), F.lit("")).alias("value")) for name in names
    ])).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    tests = type_tests(F.col("value"))
    found = values.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.count("value").alias("different"),
        *[F.bool_and(F.when(F.col("value").isNotNull(), test)).alias(kind) for kind, test in tests.items()],
    )
    inferred = F.coalesce(*[F.when(F.col(kind), F.lit(kind)) for kind in tests], F.lit("string"))
    every = table.sparkSession.createDataFrame([(name,) for name in names], "column_name string")
    return every.join(found, "column_name", "left").select(
        "column_name", inferred.alias("inferred_type"),
        F.coalesce("missing", F.lit(0)).alias("null_count"), F.coalesce("different", F.lit(0)).alias("distinct_count"))
