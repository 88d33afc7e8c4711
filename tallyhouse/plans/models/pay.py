"""Estimate each employee's expected salary from department and experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.schemas import EMPLOYEES
from tallyhouse.sources.tables import read_table


def fit_salary_model(employees: DataFrame) -> DataFrame:
    """Fit least squares with an intercept per department and a shared slope on years of experience.

    The slope is the within-department covariance divided by the within-department variance, so a
    single aggregation gives the exact fit for any number of departments.
    """
    normalized = employees.withColumn(
        "department", F.expr("coalesce(lower(trim(departament)), '')")
    )
    department_stats = (
        normalized.filter("salary > 0 AND years_exp IS NOT NULL")
        .groupBy("department")
        .agg(
            F.avg("salary").alias("mean_salary"),
            F.avg("years_exp").alias("mean_years"),
            F.regr_sxy("salary", "years_exp").alias("co_spread"),
            F.regr_sxx("salary", "years_exp").alias("spread"),
        )
    )
    slope = department_stats.selectExpr(
        "coalesce(try_divide(sum(co_spread), sum(spread)), 0)"
    ).scalar()
    prediction = F.col("mean_salary") + slope * F.expr("years_exp - mean_years")
    return (
        join_aggregate(normalized, department_stats, ["department"], "left")
        .withColumn("expected_salary", prediction)
        .selectExpr(
            "id",
            "expected_salary",
            "IF(expected_salary > 0, salary / expected_salary, NULL) AS pay_ratio",
        )
    )


def expected_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's expected salary and the ratio of actual to expected salary."""
    return fit_salary_model(read_table(spark, data_dir, EMPLOYEES))
