"""Jobs that ingest, clean and export the clinic's tables, publishing them to the store at ``output``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic import closing, listings, people, revenue
from reelcare.clinic.cleaning import CLEANED_TABLES, find_changed_cells, clean_records
from reelcare.clinic.integrity import enforce_all, mark_served
from reelcare.clinic.references import (
    find_dangling_references,
    get_large_table_links,
    find_mislinked_procedures,
)
from reelcare.clinic.rules import PROCEDURES, RULES, split_lookups
from reelcare.operators.changes import delete_rows, rekey_rows
from reelcare.operators.constraints import REJECTED_ROWS, build_quarantine_table
from reelcare.operators.joins import union_with_label
from reelcare.plans.scratch import materialize
from reelcare.sources.formats import TABLE_FORMATS
from reelcare.sources.links import refresh_fk_indexes
from reelcare.sources.store import DEFAULT_DATA_SET, Output, Store
from reelcare.sources.tables import read_named_tables, read_table, read_tables


def clinic_db_init(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the clinic's seven tables from raw exports, enforcing all constraints and marking served appointments.

    Valid lookups are also published as one combined table so that every other job can run on the output.
    Returns each input row's table name, id and ``loaded`` flag, plus the final status for appointments.
    """
    results = enforce_all(read_named_tables(spark, data_dir, RULES))
    valid_tables = {name: result.kept for name, result in results.items()}
    valid_tables["appointments"] = mark_served(
        valid_tables["appointments"], valid_tables[PROCEDURES]
    ).drop("changed")
    quarantine = build_quarantine_table(
        {name: result.rejected for name, result in results.items()}
    )
    store = Store(spark, output, base=data_dir)
    store.commit(
        {
            **valid_tables,
            **split_lookups(valid_tables["clinic_lookups"]),
            REJECTED_ROWS: quarantine,
        }
    )

    loaded = {
        name: store.read(name).selectExpr("id", "true AS loaded")
        for name in valid_tables
    }
    loaded["appointments"] = store.read("appointments").selectExpr(
        "id", "true AS loaded", "status AS final_status"
    )
    rejected = store.read(REJECTED_ROWS).selectExpr(
        "table_name", "id", "false AS loaded"
    )
    return union_with_label(loaded, "table_name", fill_missing=True).unionByName(
        rejected, allowMissingColumns=True
    )


def audit_clinic_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit referential integrity, reporting each violation with reason ``missing`` or ``other_doctor``.

    The keys of the large tables are stored co-bucketed, so later runs shuffle only the keys of tables that have
    changed. The standalone foreign key and ownership checks also use these buckets when run against the store.
    """
    store = Store(spark, output, base=data_dir, data_set=DEFAULT_DATA_SET)
    refresh_fk_indexes(store, get_large_table_links(store))
    dangling = find_dangling_references(store).withColumnRenamed(
        "missing_id", "referenced_id"
    )
    mislinked = find_mislinked_procedures(store).filter("reason = 'other_doctor'")
    return dangling.withColumn("reason", F.lit("missing")).union(
        mislinked.select(
            F.lit(PROCEDURES), "id", F.lit("appointment_id"), "appointment_id", "reason"
        )
    )


def clinic_monthly_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports, write payroll, ledger and revenue reports as CSV, and reconcile the monthly totals.

    Reports are built from the published tables and read back for validation. The balances are published last, as
    ``monthly_close``, and only if every month reconciles; otherwise the job fails.
    """
    output = Store(spark, output).root
    raw_procedures = read_table(spark, data_dir, PROCEDURES)
    clinic_db_init(spark, data_dir, output)
    store = Store(spark, output)
    procedures, employees, services, lookups = store.read_all(
        PROCEDURES, "employees", "services", "clinic_lookups"
    )
    reports = {
        "payroll_by_month": revenue.monthly_payroll(procedures, employees).orderBy(
            "month", "doctor_id"
        ),
        "service_ledger": listings.service_ledger(procedures, employees, services),
        "revenue_rollup": revenue.revenue_rollup(procedures, services, lookups),
    }
    store.commit({name: Output(df, "csv") for name, df in reports.items()})
    balances = materialize(closing.compute_monthly_balances(raw_procedures, store))
    if unbalanced := closing.find_unbalanced_months(balances).first():
        raise ValueError(f"a month does not add up: {unbalanced.asDict()}")
    store.commit({"monthly_close": balances.select(*closing.BALANCE_COLUMNS)})
    return store.read("monthly_close")


def merge_patient_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate patients, keeping the lowest id and reassigning the duplicates' appointments and procedures to it.

    Deleted records are archived in ``merged_patients`` with their ``survivor_id``. Returns every patient, appointment
    and procedure with its post-merge ``patient_id`` and a ``changed`` flag.
    """
    store = Store(spark, output, base=data_dir)
    patients = store.read("patients")
    child_tables = {name: store.read(name) for name in ("appointments", PROCEDURES)}
    id_mapping = materialize(people.find_duplicate_patients(patients))
    store.commit(
        {
            "patients": delete_rows(patients, id_mapping),
            "merged_patients": Output(
                patients.join(id_mapping.toDF("id", "survivor_id"), "id"), append=True
            ),
            **{
                name: rekey_rows(df, id_mapping, "patient_id")
                for name, df in child_tables.items()
            },
        }
    )
    pre_merge = {
        "patients": patients.withColumn("patient_id", F.col("id")),
        **child_tables,
    }
    references = union_with_label(
        {name: df.select("id", "patient_id") for name, df in pre_merge.items()},
        "table_name",
    )
    return references.join(
        id_mapping.toDF("patient_id", "new_id"), "patient_id", "left"
    ).selectExpr(
        "table_name",
        "id",
        "coalesce(new_id, patient_id) AS patient_id",
        "new_id IS NOT NULL AS changed",
    )


def clean_clinic_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Trim strings, convert blanks to nulls and fill defaults using ``as_of``; return every changed cell."""
    tables = read_named_tables(spark, data_dir, CLEANED_TABLES)
    cleaned = {name: clean_records(df, name, as_of) for name, df in tables.items()}
    Store(spark, output, base=data_dir).commit(cleaned)
    return union_with_label(
        {name: find_changed_cells(df, name, as_of) for name, df in tables.items()},
        "table_name",
    )


def propagate_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark every appointment that has a procedure as done, unless it was cancelled."""
    store = Store(spark, output, base=data_dir)
    updated = mark_served(*store.read_all("appointments", PROCEDURES))
    store.commit({"appointments": updated.drop("changed")})
    return updated.select("id", "status", "changed")


def service_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    doctor_id: str | None = None,
) -> DataFrame:
    """Export the ledger of services rendered as CSV files in report order, optionally filtered by doctor."""
    tables = read_tables(spark, data_dir, PROCEDURES, "employees", "services")
    ledger = listings.service_ledger(*tables, doctor_id)
    Store(spark, output).commit({"service_ledger": Output(ledger, "csv")})
    return ledger


def export_appointments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the appointments as CSV, JSON and Parquet, and return the rows read back from each format."""
    appointments = read_table(spark, data_dir, "appointments")
    store = Store(spark, output)
    store.commit(
        {f"appointments_{fmt}": Output(appointments, fmt) for fmt in TABLE_FORMATS}
    )
    return union_with_label(
        {fmt: store.read(f"appointments_{fmt}") for fmt in TABLE_FORMATS}, "file_format"
    )
