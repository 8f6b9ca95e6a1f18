"""Clean raw clinic records: trim text, convert blanks to null, and fill missing values with defaults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import ACTIVE, PLANNED, PROCEDURES
from reelcare.functions.text import tidy
from reelcare.functions.times import timestamp_ntz_literal

CLEANED_TABLES = ("employees", "patients", "appointments", PROCEDURES)


def clean_records(df: DataFrame, table_name: str, as_of: datetime) -> DataFrame:
    """Apply the table's cleaning rules. The operation is idempotent and drops no rows."""
    return df.withColumns(_build_cleaning_exprs(df, table_name, as_of))


def find_changed_cells(df: DataFrame, table_name: str, as_of: datetime) -> DataFrame:
    """Return ``id``, ``column_name`` and ``new_value`` (as a string) for each cell that ``clean_records`` changes."""
    exprs = _build_cleaning_exprs(df, table_name, as_of)
    comparison = df.withColumns({f"new_{name}": expr for name, expr in exprs.items()})
    stack_args = ", ".join(
        f"'{name}', string(new_{name}), new_{name} <=> {name}" for name in exprs
    )
    unpivoted = comparison.selectExpr(
        "id", f"stack({len(exprs)}, {stack_args}) AS (column_name, new_value, same)"
    )
    return unpivoted.filter("NOT same").drop("same")


def _build_cleaning_exprs(
    df: DataFrame, table_name: str, as_of: datetime
) -> dict[str, Column]:
    as_of_ts = timestamp_ntz_literal(as_of.replace(microsecond=0))
    defaults = {
        "employees": {"status": ACTIVE, "hire_date": as_of.date()},
        "patients": {"registration_date": as_of.date()},
        "appointments": {"status": PLANNED},
        PROCEDURES: {"completion_date": as_of_ts},
    }
    exprs = {
        name: tidy(F.col(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    for name, default in defaults[table_name].items():
        exprs[name] = F.coalesce(exprs.get(name, name), F.lit(default))
    if table_name == "employees":
        exprs["dismissal_date"] = F.when(
            exprs["status"] != ACTIVE, F.col("dismissal_date")
        )
    return exprs
