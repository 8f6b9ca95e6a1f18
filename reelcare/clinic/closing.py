"""Monthly revenue reconciliation across exported, rejected, loaded and reported data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.revenue import completion_month, aggregate_revenue
from reelcare.clinic.rules import PROCEDURES
from reelcare.functions.money import PRICE_TYPE, total
from reelcare.operators.constraints import REJECTED_ROWS
from reelcare.operators.joins import union_with_label
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.store import Store

LOAD_CATEGORIES = ("exported", "rejected", "loaded")
REPORTS = ("payroll", "ledger", "rollup")
BALANCE_COLUMNS = (
    "month",
    *(
        f"{category}_{metric}"
        for category in LOAD_CATEGORIES
        for metric in ("count", "revenue")
    ),
    "doctor_count",
    "salaries",
)


def compute_monthly_balances(exported: DataFrame, store: Store) -> DataFrame:
    """Compute monthly counts and revenue for the export and each stored source, reading each from its own files."""
    quarantined = store.read(REJECTED_ROWS).filter(F.col("table_name") == PROCEDURES)
    procedures_by_source = {
        "exported": exported,
        "rejected": quarantined.select(
            F.from_json("record", SCHEMAS[PROCEDURES]).alias("row")
        ).select("row.*"),
        "loaded": store.read(PROCEDURES),
        "ledger": store.read("service_ledger").withColumns(
            {
                "completion_date": F.col("work_date"),
                "actual_price": F.col("price").cast(PRICE_TYPE),
            }
        ),
    }
    return _aggregate_sources_by_month(
        {
            name: aggregate_revenue(df, completion_month())
            for name, df in procedures_by_source.items()
        }
        | {
            "payroll": store.read("payroll_by_month"),
            "rollup": store.read("revenue_rollup").filter("level = 'month'"),
        }
    )


def find_unbalanced_months(balances: DataFrame) -> DataFrame:
    """Return months where exported totals differ from rejected plus loaded, or a report differs from loaded."""
    conditions = [
        condition
        for metric in ("count", "revenue")
        for condition in (
            f"exported_{metric} = rejected_{metric} + loaded_{metric}",
            *(f"{report}_{metric} = loaded_{metric}" for report in REPORTS),
        )
    ]
    return balances.filter(f"NOT ({' AND '.join(conditions)})")


def _aggregate_sources_by_month(sources: Mapping[str, DataFrame]) -> DataFrame:
    agg_exprs = []
    for name in sources:
        is_source = F.col("source") == name
        agg_exprs.append(
            F.sum(F.when(is_source, F.col("cnt")).otherwise(0)).alias(f"{name}_count")
        )
        agg_exprs.append(
            total(F.when(is_source, F.col("revenue"))).alias(f"{name}_revenue")
        )
    normalized_sources = {
        name: df.withColumnRenamed("procedure_count", "cnt")
        for name, df in sources.items()
    }
    by_month = union_with_label(
        normalized_sources, "source", fill_missing=True
    ).groupBy("month")
    return by_month.agg(
        *agg_exprs,
        F.count("doctor_id").alias("doctor_count"),
        total("salary").alias("salaries"),
    )
