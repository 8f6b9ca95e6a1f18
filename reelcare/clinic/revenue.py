"""Payroll and revenue reports. Revenue is aggregated before joins, and monetary amounts stay decimal."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.clinic.rules import split_lookups
from reelcare.functions.money import (
    PRICE_TYPE,
    TOTAL_TYPE,
    total_or_zero,
    apply_percentage,
    total,
)
from reelcare.functions.times import month_of, time_between
from reelcare.operators.grids import explode_months
from reelcare.operators.joins import semi_join_parent, select_ids_as

# The rank error of an approximate quantile is at most the row count divided by this number.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
EXACT_DOUBLE_LIMIT = 10**13


def aggregate_revenue(procedures: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``procedure_count`` and ``revenue`` grouped by ``keys``."""
    return procedures.groupBy(*keys).agg(
        F.count("*").alias("procedure_count"), total("actual_price").alias("revenue")
    )


def completion_month() -> Column:
    """Return the first day of a procedure's completion month, aliased as ``month``."""
    return month_of(F.col("completion_date")).alias("month")


def salary() -> Column:
    """Return a doctor's ``salary_percentage`` of their ``revenue``, aliased as ``salary``."""
    return apply_percentage(F.col("revenue"), F.col("salary_percentage")).alias(
        "salary"
    )


def payroll(
    procedures: DataFrame, employees: DataFrame, first: date, last: date
) -> DataFrame:
    """Return each doctor's procedure count, revenue and salary from ``first`` through ``last``.

    Doctors with no procedures are included.
    """
    revenue = aggregate_revenue(
        procedures.filter(time_between(F.col("completion_date"), first, last)),
        "employee_id",
    )
    doctors = employees.selectExpr("id AS employee_id", "salary_percentage")
    return _fill_missing_totals(doctors.join(revenue, "employee_id", "left")).select(
        F.col("employee_id").alias("doctor_id"), "procedure_count", "revenue", salary()
    )


def monthly_payroll(procedures: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each known doctor's procedure count, revenue and salary for every month in which they worked."""
    revenue = aggregate_revenue(
        procedures, F.col("employee_id").alias("doctor_id"), completion_month()
    )
    doctors = employees.selectExpr("id AS doctor_id", "salary_percentage")
    return revenue.join(doctors, "doctor_id").select(*revenue.columns, salary())


def build_doctor_month_grid(
    employees: DataFrame, procedures: DataFrame, first: date, last: date
) -> DataFrame:
    """Return one row for every doctor and month in the period, with monthly and year-to-date revenue."""
    in_period = procedures.filter(time_between(F.col("completion_date"), first, last))
    grid = explode_months(select_ids_as(employees, "employee_id"), first, last).join(
        aggregate_revenue(in_period, "employee_id", completion_month()),
        ["employee_id", "month"],
        "left",
    )
    ytd_window = Window.partitionBy("employee_id", F.year("month")).orderBy("month")
    return _fill_missing_totals(grid).select(
        F.col("employee_id").alias("doctor_id"),
        "month",
        "procedure_count",
        "revenue",
        F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
    )


def revenue_rollup(
    procedures: DataFrame, services: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return procedure counts and revenue by service category and month, with category subtotals and a grand total."""
    categories = split_lookups(lookups)["service_categories"].toDF(
        "category_id", "category_name"
    )
    categorised = services.selectExpr("id AS service_id", "category_id").join(
        categories, "category_id"
    )
    monthly = aggregate_revenue(procedures, "service_id", completion_month()).join(
        categorised, "service_id", "left"
    )
    # Grouping sets produce no grand total for empty input, so always add a row with a zero count.
    zero_row = procedures.sparkSession.range(1, numPartitions=1).toDF("procedure_count")
    category_cols = ["category_id", "category_name"]
    level = F.when(F.grouping("category_id") == 1, "total").when(
        F.grouping("month") == 1, "category"
    )
    rollup = (
        monthly.unionByName(zero_row, allowMissingColumns=True)
        .groupingSets(
            [[*category_cols, "month"], category_cols, []], *category_cols, "month"
        )
        .agg(
            level.otherwise("month").alias("level"),
            F.sum("procedure_count").alias("cnt"),
            total("revenue").alias("revenue"),
        )
    )
    report = rollup.filter("cnt > 0 OR level = 'total'")
    return report.select(
        "level", "category_id", "month", "category_name", "cnt", "revenue"
    )


def rank_services_by_revenue(services: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return each service's revenue, its rank within its category, and its total discount from the list price."""
    catalogue = services.selectExpr("id AS service_id", "category_id", "price")
    revenue_by_price = aggregate_revenue(
        procedures.filter("actual_price IS NOT NULL"), "service_id", "actual_price"
    )
    discounted_count = F.when(
        F.col("actual_price") < F.col("price"), F.col("procedure_count")
    ).otherwise(0)
    service_totals = (
        revenue_by_price.join(catalogue, "service_id")
        .groupBy("service_id")
        .agg(
            F.sum("procedure_count").alias("procedure_count"),
            total("revenue").alias("revenue"),
            F.sum(discounted_count).alias("discounted_count"),
        )
    )
    # The window covers only the service catalogue, which does not grow with the number of procedures.
    rank_window = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return _fill_missing_totals(
        catalogue.join(service_totals, "service_id", "left")
    ).select(
        "service_id",
        "category_id",
        "procedure_count",
        "revenue",
        F.expr("procedure_count * price - revenue").cast(TOTAL_TYPE).alias("discount"),
        F.coalesce("discounted_count", F.lit(0)).alias("discounted_count"),
        F.rank().over(rank_window).cast("bigint").alias("revenue_rank"),
    )


def estimate_price_quantiles(procedures: DataFrame, services: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of non-negative charges per service category.

    Each quantile is a price that was actually charged.
    """
    categories = services.selectExpr("id AS service_id", "category_id")
    charges = procedures.filter("actual_price >= 0").join(categories, "service_id")
    price = F.col("actual_price")
    approx_quantiles = charges.groupBy("category_id").agg(
        F.count("*").alias("procedure_count"),
        F.percentile_approx(
            price.cast("double"), list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("sketched"),
    )
    # The quantile sketch stores doubles, so look up the exact value of the rare prices that lose precision.
    large_prices = charges.filter(price >= EXACT_DOUBLE_LIMIT).selectExpr(
        "category_id AS priced_in", "actual_price"
    )

    def get_quantile_price(index: int) -> Column:
        estimate = F.col("sketched")[index]
        return F.coalesce(
            F.min(F.when(price.cast("double") == estimate, price)),
            F.min(estimate.try_cast(PRICE_TYPE)),
        )

    return (
        approx_quantiles.join(
            large_prices.distinct(), F.expr("category_id <=> priced_in"), "left"
        )
        .groupBy("category_id", "procedure_count")
        .agg(
            *(
                get_quantile_price(index).alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            )
        )
    )


def compute_cohort_retention(procedures: DataFrame, patients: DataFrame) -> DataFrame:
    """Return monthly active patients and revenue for each cohort, defined by month of first treatment."""
    visits = aggregate_revenue(
        procedures.filter("completion_date IS NOT NULL"),
        "patient_id",
        completion_month(),
    )
    cohort_visits = semi_join_parent(visits, "patient_id", patients).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = cohort_visits.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_patients"), total("revenue").alias("revenue")
    )
    # Every patient is active in their first month, so the maximum monthly count equals the cohort size.
    cohort_size = (
        F.max("active_patients")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return cohorts.select(
        "cohort_month", "months_since", cohort_size, "active_patients", "revenue"
    )


def _fill_missing_totals(rows: DataFrame) -> DataFrame:
    return rows.fillna(0, ["procedure_count"]).withColumn(
        "revenue", total_or_zero("revenue")
    )
