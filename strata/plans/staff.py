"""HR queries over ``staff`` (employees) and ``departments``: filters, group
statistics, the four join kinds, subqueries, rankings and neighbours in hire order.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import bonus, coalesce_default, score_band
from strata.operators import group_total, ordered_neighbours, update_where
from strata.operators.windows import ranks_by_value
from strata.session import fresh_dir, use_job_settings
from strata.sources.schemas import STAFF, STAFF_DDL
from strata.sources.tables import source_table

PERSON = ["EmployeeID", "FirstName", "LastName"]


def hired_after(staff: DataFrame, after: str = "2022-01-01") -> DataFrame:
    """Employees hired strictly after ``after``, highest salary first."""
    return (
        staff.where(F.col("HireDate") > F.lit(after).cast("date"))
        .select(*PERSON, "Salary", "HireDate")
        .orderBy(F.col("Salary").desc())
    )


def department_salary_stats(staff: DataFrame, min_count: int = 1) -> DataFrame:
    """Head count and mean, max, min salary per department (NULL is a group)."""
    stats = staff.groupBy("DepartmentID").agg(
        F.count(F.lit(1)).alias("EmployeeCount"),
        F.avg("Salary").cast("decimal(14,6)").alias("AvgSalary"),
        F.max("Salary").alias("MaxSalary"),
        F.min("Salary").alias("MinSalary"),
    )
    return stats.where(F.col("EmployeeCount") >= min_count)


def with_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join: employees whose department exists, with its name."""
    return staff.join(departments, "DepartmentID", "inner").select(*PERSON, "DepartmentName")


def left_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with the department name, 'Unassigned' where there is none."""
    return staff.join(departments, "DepartmentID", "left").select(
        *PERSON, coalesce_default(F.col("DepartmentName"), "Unassigned").alias("DepartmentName")
    )


def departments_right(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Right join: every department with its employees, empty departments once."""
    return staff.join(departments, staff["DepartmentID"] == departments["DepartmentID"], "right").select(
        departments["DepartmentID"], "DepartmentName", "EmployeeID", "FirstName", "LastName"
    )


def full_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Full outer join; DepartmentID is the department's id (NULL when unmatched)."""
    return staff.join(departments, staff["DepartmentID"] == departments["DepartmentID"], "full").select(
        "EmployeeID", "FirstName", "LastName", departments["DepartmentID"], "DepartmentName"
    )


def above_average_salary(staff: DataFrame) -> DataFrame:
    """Employees paid more than the overall mean salary, with that mean.

    The mean is a scalar subquery (one value), so nothing is joined or collected.
    The comparison is exact: Salary * n > total.
    """
    paid = staff.where(F.col("Salary").isNotNull())
    total = paid.select(F.sum("Salary")).scalar()
    n = paid.select(F.count(F.lit(1))).scalar()
    mean = paid.select(F.avg("Salary").cast("decimal(14,6)")).scalar()
    return paid.where(F.col("Salary") * n > total).select(*PERSON, "Salary", mean.alias("OverallAvgSalary"))


def salary_ranks(staff: DataFrame) -> DataFrame:
    """Row number, rank and dense rank by salary within each department.

    NULL departments are removed first; row number breaks ties by EmployeeID,
    rank and dense rank do not (NULL salaries tie, last). Ranks are built from
    per-department salary histograms (see :func:`strata.operators.ranks_by_value`),
    so a department holding most of the staff is not ranked in one task.
    """
    ranked = ranks_by_value(
        staff.where(F.col("DepartmentID").isNotNull()).select(*PERSON, "DepartmentID", "Salary"),
        ["DepartmentID"], "Salary", "EmployeeID",
    )
    return ranked.select(
        *PERSON, "DepartmentID", "Salary", "RowNum",
        F.col("Rank").alias("SalaryRank"), F.col("DenseRank").alias("SalaryDenseRank"),
    )


def hire_order_neighbours(staff: DataFrame) -> DataFrame:
    """Salary of the employee hired just before and just after, company-wide.

    Order: HireDate ascending (NULL first), then EmployeeID. Bucketed by hire
    date and block of EmployeeID, so the work is spread over many tasks even when
    one date holds most hires (see :func:`strata.operators.ordered_neighbours`).
    """
    zero = F.lit(Decimal("0.00")).cast("decimal(10,2)")
    out = ordered_neighbours(
        staff.select(*PERSON, "HireDate", "Salary"),
        buckets=[F.col("HireDate"), F.floor(F.col("EmployeeID") / F.lit(1 << 16))],
        order=[F.col("HireDate").asc_nulls_first(), F.col("EmployeeID").asc()],
        value="Salary",
        prev_name="PrevHiredEmployeeSalary",
        next_name="NextHiredEmployeeSalary",
        default=zero,
    )
    return out.withColumns(
        {
            "PrevHiredEmployeeSalary": F.col("PrevHiredEmployeeSalary").cast("decimal(10,2)"),
            "NextHiredEmployeeSalary": F.col("NextHiredEmployeeSalary").cast("decimal(10,2)"),
        }
    )


def staff_bonus(staff: DataFrame, ratio: str = "0.10") -> DataFrame:
    return staff.select("EmployeeID", "Salary", bonus(F.col("Salary"), ratio).alias("Bonus"))


def level_band(staff: DataFrame) -> DataFrame:
    return staff.select("EmployeeID", "PerformanceScore", score_band(F.col("PerformanceScore")).alias("Band"))


def payroll_share(staff: DataFrame) -> DataFrame:
    """Each salary next to its department's total and its share of that total."""
    with_total = group_total(staff.select("EmployeeID", "DepartmentID", "Salary"), ["DepartmentID"], "Salary",
                             "department_total")
    return with_total.select(
        "EmployeeID",
        "DepartmentID",
        "Salary",
        F.col("department_total").cast("decimal(20,2)").alias("department_total"),
        F.when(F.col("department_total") != 0, F.try_divide(F.col("Salary"), F.col("department_total")))
        .cast("double")
        .alias("salary_share"),
    )


def in_located_departments(spark: SparkSession, staff: DataFrame, departments: DataFrame,
                           location: str = "North Quay") -> DataFrame:
    """Employees whose department is at ``location``, through an IN subquery.

    Spark rewrites the subquery into a left semi join; NULL ids never match.
    """
    staff.createOrReplaceTempView("staff_in_scope")
    departments.createOrReplaceTempView("departments_in_scope")
    return spark.sql(
        """
        SELECT EmployeeID, FirstName, LastName, DepartmentID
        FROM staff_in_scope
        WHERE DepartmentID IN (SELECT DepartmentID FROM departments_in_scope WHERE Location = :location)
        """,
        args={"location": location},
    )


def salary_update(staff: DataFrame, department_id: int = 20, hired_before: str = "2020-01-01",
                  raise_ratio: str = "1.05") -> DataFrame:
    """Raise salaries of one department's staff hired before a date; others unchanged."""
    pred = (F.col("DepartmentID") == department_id) & (F.col("HireDate") < F.lit(hired_before).cast("date"))
    raised = F.round(F.col("Salary") * F.lit(Decimal(raise_ratio)), 2).cast("decimal(10,2)")
    return update_where(staff, pred, {"Salary": raised}).select(*[f.name for f in STAFF.fields])


class KeyViolation(ValueError):
    """A load would store a NULL or repeated key."""


def load_typed_table(spark: SparkSession, staff: DataFrame, table: str, location: str) -> DataFrame:
    """Create the declared employees table at ``location``, insert every row, read it back.

    The key is checked first (one aggregate: NULL or repeated EmployeeID fails
    the load); VARCHAR(50) lengths are checked by Spark on insert, so a longer
    name fails instead of being cut.
    """
    check = staff.agg(
        F.count(F.when(F.col("EmployeeID").isNull(), True)).alias("null_keys"),
        (F.count("EmployeeID") - F.countDistinct("EmployeeID")).alias("repeated_keys"),
    ).first()
    if check["null_keys"] or check["repeated_keys"]:
        raise KeyViolation(
            f"EmployeeID: {check['null_keys']} NULL and {check['repeated_keys']} repeated keys; load refused"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({STAFF_DDL}) USING parquet LOCATION '{location}'")
    staff.select(*[f.name for f in STAFF.fields]).write.insertInto(table)
    return spark.table(table)


# --------------------------------------------------------------------------
# jobs


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return source_table(spark, folder, "staff")


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _staff(spark, folder), source_table(spark, folder, "departments")


def staff_hired_after_job(spark, folder):
    """Employees hired after 2022-01-01, highest salary first."""
    return hired_after(_staff(spark, folder))


def department_salary_stats_job(spark, folder):
    """Head count and salary statistics per department."""
    return department_salary_stats(_staff(spark, folder))


def staff_with_department_job(spark, folder):
    """Employees with their department's name (inner join)."""
    return with_department(*_both(spark, folder))


def staff_left_department_job(spark, folder):
    """Every employee with a department name or 'Unassigned'."""
    return left_department(*_both(spark, folder))


def departments_right_staff_job(spark, folder):
    """Every department with its employees (right join)."""
    return departments_right(*_both(spark, folder))


def staff_department_full_job(spark, folder):
    """Employees and departments, unmatched on either side kept."""
    return full_department(*_both(spark, folder))


def staff_above_average_salary_job(spark, folder):
    """Employees paid above the overall mean salary."""
    return above_average_salary(_staff(spark, folder))


def department_salary_ranks_job(spark, folder):
    """Row number, rank and dense rank by salary per department."""
    return salary_ranks(_staff(spark, folder))


def hire_order_neighbours_job(spark, folder):
    """Salaries of the previous and next hire, company-wide."""
    return hire_order_neighbours(_staff(spark, folder))


def staff_bonus_job(spark, folder):
    """Bonus at 10 % of salary."""
    return staff_bonus(_staff(spark, folder))


def staff_level_band_job(spark, folder):
    """Senior / Mid-Level / Junior band by performance score."""
    return level_band(_staff(spark, folder))


def department_payroll_share_job(spark, folder):
    """Salary, department total and share of it."""
    return payroll_share(_staff(spark, folder))


def staff_in_located_departments_job(spark, folder, location: str = "North Quay"):
    """Employees of departments at a location (IN subquery)."""
    staff, departments = _both(spark, folder)
    return in_located_departments(spark, staff, departments, location)


def staff_salary_update_job(spark, folder):
    """5 % raise for one department's early hires; other rows unchanged."""
    return salary_update(_staff(spark, folder))


def load_staff_table_job(spark, folder, location: str | None = None, table: str | None = None):
    """Create the typed employees table, insert every row, read it back."""
    location = location or fresh_dir(spark, "staff_table")
    table = table or f"staff_{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    return load_typed_table(spark, _staff(spark, folder), table, location)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

STAFF_HIRED_AFTER_SQL = """
SELECT EmployeeID, FirstName, LastName, Salary, HireDate FROM staff
WHERE HireDate > DATE '2022-01-01' ORDER BY Salary DESC
"""

# DuckDB's decimal mean is a double, so the six-place mean is computed exactly in
# integer millionths and rounded half away from zero.
DEPARTMENT_SALARY_STATS_SQL = """
SELECT DepartmentID, cnt AS EmployeeCount,
       CAST(CAST(sign(t) * ((2 * abs(t) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))
         AS AvgSalary,
       MaxSalary, MinSalary
FROM (SELECT DepartmentID, count(*) AS cnt, CAST(sum(Salary) * 100 AS HUGEINT) AS t, count(Salary) AS n,
             max(Salary) AS MaxSalary, min(Salary) AS MinSalary
      FROM staff GROUP BY DepartmentID) g
WHERE cnt > 0
"""

STAFF_WITH_DEPARTMENT_SQL = """
SELECT e.EmployeeID, e.FirstName, e.LastName, d.DepartmentName
FROM staff e JOIN departments d ON e.DepartmentID = d.DepartmentID
"""

STAFF_LEFT_DEPARTMENT_SQL = """
SELECT e.EmployeeID, e.FirstName, e.LastName, coalesce(d.DepartmentName, 'Unassigned') AS DepartmentName
FROM staff e LEFT JOIN departments d ON e.DepartmentID = d.DepartmentID
"""

DEPARTMENTS_RIGHT_STAFF_SQL = """
SELECT d.DepartmentID, d.DepartmentName, e.EmployeeID, e.FirstName, e.LastName
FROM staff e RIGHT JOIN departments d ON e.DepartmentID = d.DepartmentID
"""

STAFF_DEPARTMENT_FULL_SQL = """
SELECT e.EmployeeID, e.FirstName, e.LastName, d.DepartmentID, d.DepartmentName
FROM staff e FULL OUTER JOIN departments d ON e.DepartmentID = d.DepartmentID
"""

STAFF_ABOVE_AVERAGE_SALARY_SQL = """
WITH m AS (SELECT CAST(sum(Salary) * 100 AS HUGEINT) AS t, count(Salary) AS n FROM staff)
SELECT e.EmployeeID, e.FirstName, e.LastName, e.Salary,
       CAST(CAST(sign(m.t) * ((2 * abs(m.t) * 10000 + m.n) // (2 * m.n)) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(14,6)) AS OverallAvgSalary
FROM staff e, m
WHERE e.Salary IS NOT NULL AND CAST(e.Salary * 100 AS HUGEINT) * m.n > m.t
"""

DEPARTMENT_SALARY_RANKS_SQL = """
SELECT EmployeeID, FirstName, LastName, DepartmentID, Salary,
       CAST(row_number() OVER (PARTITION BY DepartmentID ORDER BY Salary DESC NULLS LAST, EmployeeID) AS INTEGER)
         AS RowNum,
       CAST(rank() OVER (PARTITION BY DepartmentID ORDER BY Salary DESC NULLS LAST) AS INTEGER) AS SalaryRank,
       CAST(dense_rank() OVER (PARTITION BY DepartmentID ORDER BY Salary DESC NULLS LAST) AS INTEGER)
         AS SalaryDenseRank
FROM staff WHERE DepartmentID IS NOT NULL
"""

HIRE_ORDER_NEIGHBOURS_SQL = """
SELECT EmployeeID, FirstName, LastName, HireDate, Salary,
       CASE WHEN rn = 1 THEN CAST(0 AS DECIMAL(10,2)) ELSE prev_s END AS PrevHiredEmployeeSalary,
       CASE WHEN rn = cnt THEN CAST(0 AS DECIMAL(10,2)) ELSE next_s END AS NextHiredEmployeeSalary
FROM (
  SELECT *, lag(Salary) OVER w AS prev_s, lead(Salary) OVER w AS next_s,
         row_number() OVER w AS rn, count(*) OVER () AS cnt
  FROM staff WINDOW w AS (ORDER BY HireDate ASC NULLS FIRST, EmployeeID)
)
"""

STAFF_BONUS_SQL = """
SELECT EmployeeID, Salary, CAST(Salary * 0.10 AS DECIMAL(13,3)) AS Bonus FROM staff
"""

STAFF_LEVEL_BAND_SQL = """
SELECT EmployeeID, PerformanceScore,
       CASE WHEN PerformanceScore >= 90 THEN 'Senior' WHEN PerformanceScore >= 70 THEN 'Mid-Level'
            WHEN PerformanceScore IS NOT NULL THEN 'Junior' END AS Band
FROM staff
"""

DEPARTMENT_PAYROLL_SHARE_SQL = """
SELECT e.EmployeeID, e.DepartmentID, e.Salary, CAST(t.total AS DECIMAL(20,2)) AS department_total,
       CASE WHEN t.total IS NULL OR t.total = 0 OR e.Salary IS NULL THEN NULL
            ELSE CAST(e.Salary AS DOUBLE) / CAST(t.total AS DOUBLE) END AS salary_share
FROM staff e JOIN (SELECT DepartmentID, sum(Salary) AS total FROM staff GROUP BY DepartmentID) t
  ON e.DepartmentID IS NOT DISTINCT FROM t.DepartmentID
"""

STAFF_IN_LOCATED_DEPARTMENTS_SQL = """
SELECT EmployeeID, FirstName, LastName, DepartmentID FROM staff
WHERE DepartmentID IN (SELECT DepartmentID FROM departments WHERE Location = 'North Quay')
"""

STAFF_SALARY_UPDATE_SQL = """
SELECT EmployeeID, FirstName, LastName, DepartmentID,
       CASE WHEN DepartmentID = 20 AND HireDate < DATE '2020-01-01'
            THEN CAST(round(Salary * 1.05, 2) AS DECIMAL(10,2)) ELSE Salary END AS Salary,
       HireDate, PerformanceScore
FROM staff
"""

LOAD_STAFF_TABLE_SQL = """
SELECT EmployeeID, FirstName, LastName, DepartmentID, Salary, HireDate, PerformanceScore FROM staff
"""
