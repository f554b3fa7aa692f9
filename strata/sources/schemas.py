"""Declared schemas of the landing data and the layer tables.

Landing files are read with these schemas instead of inference: inference costs
an extra pass over the input and its result drifts with the data.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORRUPT = "_corrupt_record"


def _s(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: One sales message as it arrives in a JSON-lines landing file.
SALES_LINE = _s(
    ("txn_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", StringType()),
    ("quantity", LongType()),
    ("amount", DoubleType()),
    ("txn_timestamp", StringType()),
)

#: One sensor message as it arrives in a JSON-lines landing file.
READING_LINE = _s(
    ("device_id", StringType()),
    ("timestamp", StringType()),
    ("temperature_f", DoubleType()),
    ("humidity", DoubleType()),
    ("battery_level", LongType()),
)

#: One customer export row, all text as received (ids are numeric).
CUSTOMER_EXPORT = _s(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("join_date", StringType()),
    ("country", StringType()),
    ("tier", StringType()),
)

#: Raw purchases table: landing line, landing file and arrival, unparsed line text.
RAW_PURCHASES = StructType(
    SALES_LINE.fields
    + [
        StructField("file_name", StringType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField(CORRUPT, StringType(), True),
    ]
)

#: Raw readings table.
RAW_READINGS = StructType(
    READING_LINE.fields
    + [
        StructField("file_name", StringType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField(CORRUPT, StringType(), True),
    ]
)

#: Employees, as declared for the typed staff table.
STAFF = _s(
    ("EmployeeID", LongType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("DepartmentID", IntegerType()),
    ("Salary", DecimalType(10, 2)),
    ("HireDate", DateType()),
    ("PerformanceScore", IntegerType()),
)

#: DDL of the typed staff table: lengths are checked on insert.
STAFF_DDL = (
    "EmployeeID BIGINT NOT NULL, FirstName VARCHAR(50), LastName VARCHAR(50), "
    "DepartmentID INT, Salary DECIMAL(10,2), HireDate DATE, PerformanceScore INT"
)


def with_corrupt_column(schema: StructType) -> StructType:
    """``schema`` plus the column that keeps the text of lines that did not parse."""
    return StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
