"""Sorted clinic listings. Strings sort by code point; nulls sort first when ascending and last when descending."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.forms import parse_delete_posts
from reelcare.clinic.rules import split_lookups
from reelcare.functions.money import price_text
from reelcare.functions.names import NAME_PARTS, full_name
from reelcare.functions.times import time_text
from reelcare.operators.joins import semi_join_parent, union_with_label
from reelcare.operators.numbering import number_rows, number_within
from reelcare.plans.parallel import run_concurrently


def parse_doctor_id(doctor_id: int | str) -> Column:
    """Parse a doctor id as a bigint literal, or null on overflow. Raise ``ValueError`` unless it is all digits."""
    if not re.fullmatch("[0-9]+", str(doctor_id)):
        raise ValueError(f"a doctor id is written in digits, not {doctor_id!r}")
    return F.lit(str(doctor_id)).try_cast("bigint")


def filter_by_doctor(df: DataFrame, doctor_id: int | str | None) -> DataFrame:
    """Filter on ``employee_id``, or return all rows if ``doctor_id`` is ``None``."""
    return (
        df
        if doctor_id is None
        else df.filter(F.col("employee_id") == parse_doctor_id(doctor_id))
    )


def build_staff_roster(
    employees: DataFrame, lookups: DataFrame, status: str | None = None
) -> DataFrame:
    """List doctors with their specialization in name order, optionally filtered by ``status``."""
    if status is not None:
        employees = employees.filter(F.col("status") == status)
    specializations = split_lookups(lookups)["specializations"].toDF(
        "specialization_id", "specialization_name"
    )
    staff = employees.select("id", *NAME_PARTS, "specialization_id", "status")
    staff = staff.join(specializations, "specialization_id")
    return number_rows(staff, [*NAME_PARTS, "id"]).select(
        "id", "row_no", full_name().alias("full_name"), "specialization_name", "status"
    )


def get_doctor_profiles(
    requests: DataFrame, employees: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Look up the doctor's name and specialization for each request; ``found`` is false if either lookup fails."""
    specializations = split_lookups(lookups)["specializations"].toDF(
        "specialization_id", "specialization_name"
    )
    profiles = employees.join(specializations, "specialization_id").select(
        F.col("id").alias("employee_id"),
        full_name().alias("full_name"),
        "specialization_name",
    )
    joined = requests.join(profiles, "employee_id", "left")
    return joined.selectExpr(
        "seq", "employee_id", "full_name IS NOT NULL AS found", *profiles.columns[1:]
    )


def get_doctor_schedules(
    appointments: DataFrame,
    employees: DataFrame,
    patients: DataFrame,
    services: DataFrame,
    doctor_id: int | str | None = None,
) -> DataFrame:
    """List each doctor's bookings of any status, oldest first, with patient and service names."""
    bookings = filter_by_doctor(appointments, doctor_id)
    detail_cols = [
        "appointment_datetime",
        "status",
        "notes",
        "patient_full_name",
        "service_name",
    ]
    enriched = semi_join_parent(
        _with_names(bookings, patients, services), "employee_id", employees
    )
    numbered = number_within(
        enriched.select("id", "employee_id", *detail_cols),
        "employee_id",
        ["appointment_datetime", "id"],
        sized_like=bookings,
    )
    return numbered.select("id", "employee_id", "row_no", *detail_cols)


def get_procedure_history(
    procedures: DataFrame,
    employees: DataFrame,
    patients: DataFrame,
    services: DataFrame,
    doctor_id: int | str | None = None,
) -> DataFrame:
    """List each doctor's completed procedures, newest first, with patient, service and price."""
    filtered = filter_by_doctor(procedures, doctor_id)
    detail_cols = [
        "completion_date",
        "actual_price",
        "notes",
        "appointment_id",
        "service_name",
        "patient_full_name",
    ]
    enriched = semi_join_parent(
        _with_names(filtered, patients, services), "employee_id", employees
    )
    newest_first = [F.desc("completion_date"), F.desc("id")]
    numbered = number_within(
        enriched.select("id", "employee_id", *detail_cols),
        "employee_id",
        newest_first,
        sized_like=filtered,
    )
    return numbered.select("id", "employee_id", "row_no", *detail_cols)


def service_ledger(
    procedures: DataFrame,
    employees: DataFrame,
    services: DataFrame,
    doctor_id: int | str | None = None,
) -> DataFrame:
    """List the services rendered, ordered by doctor surname and completion time."""
    doctors = employees.select(
        F.col("id").alias("employee_id"),
        "surname",
        full_name().alias("doctor_full_name"),
    )
    filtered = filter_by_doctor(procedures, doctor_id).drop(
        "appointment_id", "patient_id", "notes"
    )
    entries = filtered.join(_select_service_names(services), "service_id").join(
        doctors, "employee_id"
    )
    return number_rows(entries, ["surname", "completion_date", "id"]).select(
        F.col("id").alias("procedure_id"),
        "row_no",
        F.col("employee_id").alias("doctor_id"),
        "doctor_full_name",
        F.col("completion_date").cast("date").alias("work_date"),
        "service_name",
        price_text(F.col("actual_price")).alias("price"),
    )


def build_pick_lists(
    employees: DataFrame,
    patients: DataFrame,
    services: DataFrame,
    lookups: DataFrame,
    appointments: DataFrame,
) -> DataFrame:
    """Build the form pick lists: staff, patients, services, specializations and each doctor's bookings."""
    entity_choices, booking_choices = run_concurrently(
        employees.sparkSession,
        lambda: _build_entity_choices(employees, patients, services, lookups),
        lambda: _build_booking_choices(appointments, employees),
    )
    choices = entity_choices.unionByName(booking_choices, allowMissingColumns=True)
    return choices.selectExpr(
        "list_name", "id", "employee_id AS doctor_id", "row_no", "label"
    )


def get_owned_records(
    posts: DataFrame,
    appointments: DataFrame,
    procedures: DataFrame,
    patients: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Look up the target record of each delete request, returning details only if the requesting doctor owns it."""

    def lookup_records(entity: str, df: DataFrame, time_col: str) -> DataFrame:
        records = df.selectExpr(
            "id",
            "employee_id",
            "patient_id",
            "service_id",
            f"{time_col} AS record_time",
        )
        return parse_delete_posts(posts, entity).join(
            records, ["id", "employee_id"], "left"
        )

    records_by_form = {
        "appointment_delete": lookup_records(
            "appointment", appointments, "appointment_datetime"
        ),
        "procedure_delete": lookup_records("procedure", procedures, "completion_date"),
    }
    enriched = (
        union_with_label(records_by_form, "form")
        .join(
            _select_service_names(services).withColumn("service_found", F.lit(True)),
            "service_id",
            "left",
        )
        .join(_select_patient_names(patients), "patient_id", "left")
    )
    found = F.expr("service_found IS NOT NULL AND patient_full_name IS NOT NULL")
    details = [
        F.when(found, F.col(name)).alias(name)
        for name in ("record_time", "service_name", "patient_full_name")
    ]
    return enriched.select(
        "seq", "form", F.col("id").alias("record_id"), found.alias("found"), *details
    )


def _select_service_names(services: DataFrame) -> DataFrame:
    return services.selectExpr("id AS service_id", "name AS service_name")


def _select_patient_names(patients: DataFrame) -> DataFrame:
    return patients.select(
        F.col("id").alias("patient_id"), full_name().alias("patient_full_name")
    )


def _with_names(
    visits: DataFrame, patients: DataFrame, services: DataFrame
) -> DataFrame:
    return visits.join(_select_service_names(services), "service_id").join(
        _select_patient_names(patients), "patient_id"
    )


def _build_entity_choices(
    employees: DataFrame, patients: DataFrame, services: DataFrame, lookups: DataFrame
) -> DataFrame:
    def select_choices(df: DataFrame, label: Column, *order_by: str) -> DataFrame:
        return df.select(
            "id", label.alias("label"), F.array(*order_by).alias("sort_key")
        )

    pick_lists = {
        "employees": select_choices(employees, full_name(), *NAME_PARTS),
        "patients": select_choices(patients, full_name(), *NAME_PARTS),
        "services": select_choices(services, F.col("name"), "name"),
        "specializations": select_choices(
            split_lookups(lookups)["specializations"], F.col("name"), "name"
        ),
    }
    return number_within(
        union_with_label(pick_lists, "list_name"), "list_name", ["sort_key", "id"]
    )


def _build_booking_choices(appointments: DataFrame, employees: DataFrame) -> DataFrame:
    bookings = semi_join_parent(
        appointments.select("id", "employee_id", "appointment_datetime"),
        "employee_id",
        employees,
    )
    newest_first = [F.desc("appointment_datetime"), F.desc("id")]
    numbered = number_within(
        bookings, "employee_id", newest_first, sized_like=appointments
    )
    return numbered.withColumns(
        {
            "list_name": F.lit("bookings"),
            "label": time_text(F.col("appointment_datetime")),
        }
    )
