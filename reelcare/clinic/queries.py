"""Read-only queries over the clinic tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic import (
    cancellations,
    forecast,
    forms,
    integrity,
    listings,
    people,
    prefill,
    revenue,
    scheduling,
)
from reelcare.clinic.references import (
    find_dangling_references,
    find_mislinked_procedures,
)
from reelcare.clinic.rules import PROCEDURES, RULES
from reelcare.operators.constraints import unique_key_violations
from reelcare.operators.joins import union_with_label
from reelcare.ratings.rules import RULES as RATING_SITE_RULES
from reelcare.sources.posts import extract_form_posts
from reelcare.sources.store import open_input
from reelcare.sources.tables import read_named_tables, read_table, read_tables

_ENTITY_TABLES = ("employees", "patients", "services")


def staff_roster(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """List doctors with their specialization in name order, optionally filtered by ``status``."""
    return listings.build_staff_roster(
        *read_tables(spark, data_dir, "employees", "clinic_lookups"), status
    )


def doctor_cards(
    spark: SparkSession, data_dir: str, doctor_id: str | None = None
) -> DataFrame:
    """Return the doctor profile for each employee delete request, or only for ``doctor_id`` with a null ``seq``."""
    if doctor_id is None:
        requests = extract_form_posts(
            read_table(spark, data_dir, "form_posts"),
            "employee_delete",
            ["employee_id"],
        )
    else:
        request_cols = F.lit(None).cast("bigint").alias(
            "seq"
        ), listings.parse_doctor_id(doctor_id).alias("employee_id")
        requests = spark.range(1, numPartitions=1).select(*request_cols)
    return listings.get_doctor_profiles(
        requests, *read_tables(spark, data_dir, "employees", "clinic_lookups")
    )


def doctor_schedules(
    spark: SparkSession, data_dir: str, doctor_id: str | None = None
) -> DataFrame:
    """List each doctor's bookings, oldest first, optionally filtered by ``doctor_id``."""
    return listings.get_doctor_schedules(
        *read_tables(spark, data_dir, "appointments", *_ENTITY_TABLES), doctor_id
    )


def procedure_history(
    spark: SparkSession, data_dir: str, doctor_id: str | None = None
) -> DataFrame:
    """List each doctor's completed procedures, newest first, optionally filtered by ``doctor_id``."""
    return listings.get_procedure_history(
        *read_tables(spark, data_dir, PROCEDURES, *_ENTITY_TABLES), doctor_id
    )


def pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted pick lists of staff, patients, services, specializations and each doctor's bookings."""
    return listings.build_pick_lists(
        *read_tables(spark, data_dir, *_ENTITY_TABLES, "clinic_lookups", "appointments")
    )


def lookup_owned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the target record of each delete request, returning details only if the requesting doctor owns it."""
    tables = read_tables(
        spark,
        data_dir,
        "form_posts",
        "appointments",
        PROCEDURES,
        "patients",
        "services",
    )
    return listings.get_owned_records(*tables)


def prefill_edit_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values, as form strings, of each edited record that the requesting doctor may access."""
    return prefill.get_prefill_fields(
        *read_tables(
            spark, data_dir, "form_posts", "employees", "appointments", PROCEDURES
        )
    )


def payroll_for_period(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """Compute each doctor's salary for a period as their individual percentage of their service revenue."""
    return revenue.payroll(
        *read_tables(spark, data_dir, PROCEDURES, "employees"), first, last
    )


def doctor_month_grid(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Build a dense grid of doctors and months with revenue and year-to-date totals."""
    return revenue.build_doctor_month_grid(
        *read_tables(spark, data_dir, "employees", PROCEDURES), first, last
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate procedure counts and revenue by service category and month, with subtotals and a grand total."""
    return revenue.revenue_rollup(
        *read_tables(spark, data_dir, PROCEDURES, "services", "clinic_lookups")
    )


def service_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by revenue within their category and report discounts from the list price."""
    return revenue.rank_services_by_revenue(
        *read_tables(spark, data_dir, "services", PROCEDURES)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of charged prices in each service category."""
    return revenue.estimate_price_quantiles(
        *read_tables(spark, data_dir, PROCEDURES, "services")
    )


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient retention and revenue by cohort for each month since the first treatment."""
    return revenue.compute_cohort_retention(
        *read_tables(spark, data_dir, PROCEDURES, "patients")
    )


def booking_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active bookings that overlap for the same doctor."""
    return scheduling.find_booking_overlaps(
        *read_tables(spark, data_dir, "appointments", "services")
    )


def doctor_free_slots(
    spark: SparkSession, data_dir: str, min_minutes: int = 15
) -> DataFrame:
    """Find gaps in each doctor's working days that are long enough for another booking."""
    return scheduling.find_doctor_free_slots(
        *read_tables(spark, data_dir, "appointments", "services"), min_minutes
    )


def doctor_working_hours(
    spark: SparkSession, data_dir: str, doctor_id: str | None = None
) -> DataFrame:
    """Compute the start, end and duration of booked work per doctor and day, optionally filtered by ``doctor_id``."""
    appointments, services = read_tables(spark, data_dir, "appointments", "services")
    return scheduling.compute_doctor_working_hours(
        listings.filter_by_doctor(appointments, doctor_id), services
    )


def resolve_booking_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each doctor's overlapping bookings on a first-come, first-served basis."""
    return scheduling.resolve_booking_overlaps(
        *read_tables(spark, data_dir, "appointments", "services")
    )


def booking_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Count cancelled, served, missed and upcoming bookings by specialization and month."""
    return scheduling.count_booking_outcomes(
        *read_tables(spark, data_dir, "appointments", "employees", PROCEDURES), as_of
    )


def staff_headcount(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Compute hires, dismissals and month-end headcount by specialization."""
    return people.compute_staff_headcount(
        read_table(spark, data_dir, "employees"), first, last
    )


def patient_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient records linked by shared phones or emails, which may indicate one person or household."""
    return people.group_patients_by_contact(read_table(spark, data_dir, "patients"))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinic rows that violate a required-value, range, status or cross-column constraint."""
    return integrity.check_row_rules(read_named_tables(spark, data_dir, RULES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the clinic tables that have no parent row."""
    return find_dangling_references(open_input(spark, data_dir))


def deletable_clinic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which patients, services, specializations and categories can be deleted, with their reference counts."""
    return integrity.count_child_references(read_named_tables(spark, data_dir, RULES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services, lookups and rating-site users that violate a unique constraint on their natural key."""
    rules = {**RULES, **RATING_SITE_RULES}
    violations = {
        name: unique_key_violations(df, rules[name].unique).select(
            "id", "first_id", "group_size"
        )
        for name, df in read_named_tables(
            spark, data_dir, ["users", "services", "clinic_lookups"]
        ).items()
    }
    return union_with_label(violations, "table_name")


def check_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active appointments with the same doctor and start time."""
    return integrity.check_double_bookings(read_table(spark, data_dir, "appointments"))


def check_procedure_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures whose linked appointment is missing or belongs to another doctor."""
    return find_mislinked_procedures(open_input(spark, data_dir))


def validate_employee_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted employee form and return all errors."""
    tables = read_tables(spark, data_dir, "form_posts", "employees", "clinic_lookups")
    return forms.select_validation_results(forms.check_employee_posts(*tables))


def validate_appointment_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted booking independently against the stored tables and return all errors."""
    validated = forms.check_appointment_posts(
        *read_tables(spark, data_dir, "form_posts", "appointments", *_ENTITY_TABLES)
    )
    return forms.select_validation_results(forms.reject_taken_slots(validated))


def validate_procedure_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted procedure independently against the stored tables and return all errors."""
    tables = read_tables(
        spark, data_dir, "form_posts", PROCEDURES, "appointments", *_ENTITY_TABLES
    )
    return forms.select_validation_results(forms.check_procedure_posts(*tables))


def predict_cancellations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the cancellation probability of each appointment on or after ``cutoff``, training on earlier ones."""
    return cancellations.predict_cancellations(
        read_table(spark, data_dir, "appointments"), cutoff
    )


def forecast_daily_procedures(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 10, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Forecast daily procedure counts per service category, training on the preceding days."""
    tables = read_tables(spark, data_dir, PROCEDURES, "services", "clinic_lookups")
    return forecast.forecast_daily_procedures(*tables, first, last)
