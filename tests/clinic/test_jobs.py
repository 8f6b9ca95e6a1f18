"""Test the outputs of the clinic's load, export and change jobs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from reelcare.clinic import change_jobs, cleaning, jobs, monthly_table, queries, revenue
from reelcare.clinic.rules import LOOKUP_KINDS, PROCEDURES, RULES
from reelcare.operators.constraints import audit
from reelcare.sources.store import Store
from tests.support import (
    assert_same_rows,
    read_published_csv,
    make_df,
    stopping_before_publish,
    collect_tuples,
    write_tables,
)

CHANGED_TABLES = ("employees", "appointments", PROCEDURES)


def assert_no_rule_violations(store):
    tables = {
        name: store.read(name)
        for name in [*LOOKUP_KINDS, *RULES]
        if name != "clinic_lookups"
    }
    for name in set(tables) & set(RULES):
        assert collect_tuples(audit(tables[name], RULES[name], tables)) == []
        ids = collect_tuples(tables[name], "id")
        assert 0 < len(set(ids)) == len(ids)


def test_constraints_hold_after_initial_load_and_change_jobs(spark, messy_dir, output):
    jobs.clinic_db_init(spark, messy_dir, output)
    assert_no_rule_violations(Store(spark, output))
    for job in (
        change_jobs.save_employee_posts,
        change_jobs.save_appointment_posts,
        change_jobs.save_procedure_posts,
        change_jobs.dismiss_employees,
        change_jobs.delete_procedures,
        change_jobs.delete_appointments_set_null,
        change_jobs.delete_employees_restrict,
        change_jobs.rekey_employees_cascade,
    ):
        job(spark, messy_dir, output)
    store = Store(spark, output)
    assert_no_rule_violations(store)
    quarantined = collect_tuples(store.read("rejected_posts"), "seq", "form", "errors")
    assert len({form for _, form, _ in quarantined}) == 8
    assert len({seq for seq, _, errors in quarantined if errors}) == len(quarantined)


@pytest.mark.parametrize(
    "job", [change_jobs.save_procedure_posts, change_jobs.rekey_employees_cascade]
)
def test_change_job_is_idempotent_after_failure_and_rerun(
    spark, messy_dir, output, job
):
    with stopping_before_publish():
        job(spark, messy_dir, output)
    assert Store(spark, output).version == 0
    job(spark, messy_dir, output)
    first_snapshot = Store(spark, output, messy_dir)
    job(spark, messy_dir, output)
    for name in (*CHANGED_TABLES, "rejected_posts"):
        assert_same_rows(
            Store(spark, output, messy_dir).read(name), first_snapshot.read(name)
        )


def test_reports_read_change_job_output(spark, messy_dir, output):
    updated_employees = change_jobs.dismiss_employees(spark, messy_dir, output)
    roster = set(collect_tuples(queries.staff_roster(spark, output), "id", "status"))
    assert roster <= set(collect_tuples(updated_employees, "id", "status"))
    assert roster != set(
        collect_tuples(queries.staff_roster(spark, messy_dir), "id", "status")
    )


def test_cleaning_is_idempotent(spark, messy_dir, output):
    as_of = datetime(2030, 2, 3, 4, 5, 6)
    changes = set(
        collect_tuples(
            jobs.clean_clinic_records(spark, messy_dir, output, as_of),
            "column_name",
            "new_value",
        )
    )
    assert {
        ("hire_date", "2030-02-03"),
        ("completion_date", "2030-02-03 04:05:06"),
    } <= changes
    for table in cleaning.CLEANED_TABLES:
        assert cleaning.find_changed_cells(
            Store(spark, output).read(table), table, as_of
        ).isEmpty()


def test_ledger_export_is_ordered_and_filtered_by_doctor(
    spark, messy, messy_dir, output
):
    doctor_id = str(messy["employees"][0]["id"])
    jobs.service_ledger(spark, messy_dir, output, doctor_id)
    exported = read_published_csv(Store(spark, output), "service_ledger")
    assert {record["doctor_id"] for record in exported} == {doctor_id}
    assert [int(record["row_no"]) for record in exported] == list(
        range(1, len(exported) + 1)
    )
    jobs.service_ledger(spark, messy_dir, output, "9" * 30)
    assert read_published_csv(Store(spark, output), "service_ledger") == []


@pytest.mark.parametrize("doctor_id", ["", "-1", "1.0", "7\n", "٣"])
def test_ledger_rejects_malformed_doctor_id(spark, messy_dir, doctor_id):
    with pytest.raises(ValueError, match="digits"):
        jobs.service_ledger(spark, messy_dir, doctor_id=doctor_id)


@pytest.mark.parametrize(
    "report", [queries.doctor_schedules, queries.procedure_history]
)
def test_single_doctor_report_matches_filtered_full_report(
    spark, messy, messy_dir, report
):
    doctor_id = messy["employees"][0]["id"]
    assert_same_rows(
        report(spark, messy_dir, doctor_id),
        report(spark, messy_dir).filter(f"employee_id = {doctor_id}"),
    )


def test_roster_filters_by_status(spark, messy_dir):
    roster = collect_tuples(
        queries.staff_roster(spark, messy_dir, "dismissed"), "row_no", "status"
    )
    assert roster and roster == [
        (row_no, "dismissed") for row_no in range(1, len(roster) + 1)
    ]


def test_payroll_includes_full_days_and_rounds_after_aggregation():
    times = [
        datetime(2024, 2, 29),
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        datetime(2024, 3, 1),
    ]
    common_fields = {"employee_id": 1, "actual_price": Decimal("0.01")}
    procedures = [
        {"id": key, "completion_date": time, **common_fields}
        for key, time in enumerate(times)
    ]
    doctors = [
        {"id": 1, "salary_percentage": Decimal(25)},
        {"id": 2, "salary_percentage": Decimal(40)},
    ]
    result = revenue.payroll(
        make_df(PROCEDURES, procedures),
        make_df("employees", doctors),
        date(2024, 2, 29),
        date(2024, 2, 29),
    )
    assert_same_rows(result, [(1, 2, Decimal("0.02"), Decimal("0.01")), (2, 0, 0, 0)])


def test_procedures_are_partitioned_by_month_sorted_and_fully_refreshed(
    spark, messy_dir, tmp_path, output
):
    publish = monthly_table.publish_procedures_by_month
    months = collect_tuples(publish(spark, messy_dir, output), "month")
    (table_dir,) = {
        Path(partition_path).parent
        for partition_path in Store(spark, output).paths(PROCEDURES)
    }
    assert len(list(table_dir.glob("month=*"))) == len(months)
    for file in table_dir.glob("*/*.parquet"):
        rows = pq.read_table(
            file, columns=["employee_id", "completion_date"], partitioning=None
        )
        assert rows == rows.sort_by(
            [(name, "ascending") for name in rows.column_names],
            null_placement="at_start",
        )

    smaller_dir = write_tables(
        tmp_path / "smaller",
        **{PROCEDURES: [{"id": 1, "completion_date": datetime(2031, 5, 6)}]},
    )
    assert collect_tuples(publish(spark, smaller_dir, output)) == [
        (date(2031, 5, 1), 1, 0, 0)
    ]
    assert Store(spark, output).superseded() == [str(table_dir)]


def test_monthly_close_requires_written_reports_to_reconcile(spark, messy_dir, output):
    original_payroll = revenue.monthly_payroll
    with patch.object(
        revenue, "monthly_payroll", lambda *tables: original_payroll(*tables).limit(1)
    ):
        with pytest.raises(ValueError, match="does not add up"):
            jobs.clinic_monthly_close(spark, messy_dir, output)
    assert not Store(spark, output).has("monthly_close")
    total_salaries = sum(
        amount
        for (amount,) in collect_tuples(
            jobs.clinic_monthly_close(spark, messy_dir, output), "salaries"
        )
    )
    exported = read_published_csv(Store(spark, output), "payroll_by_month")
    assert 0 < total_salaries == sum(Decimal(row["salary"]) for row in exported)


def test_patient_deduplication_is_idempotent_and_preserves_history(
    spark, tmp_path, output
):
    """All patient details, including phone numbers, are synthetic."""
    birth_date = date(1980, 1, 1)
    patients = [
        (3, "Bell", "Ann", None, "+0 (12) 34", "a@example.org", birth_date),
        (5, " Bell", "Ann ", " ", "01234", None, birth_date),
        (6, "bell", "Ann", None, "01234", None, birth_date),
        *((key, "Bell", "Ann", None, "-", None, birth_date) for key in (7, 8)),
    ]
    visits = {
        "appointments": [(1, 5), (2, 6), (3, None), (4, 99)],
        PROCEDURES: [{"id": 1, "patient_id": 5, "notes": "x"}],
    }
    data_dir = write_tables(tmp_path / "data", patients=patients, **visits)
    changes = (
        jobs.merge_patient_cards(spark, data_dir, output)
        .filter("changed")
        .drop("changed")
    )
    assert_same_rows(
        changes, [("patients", 5, 3), ("appointments", 1, 3), (PROCEDURES, 1, 3)]
    )
    assert jobs.merge_patient_cards(spark, data_dir, output).filter("changed").isEmpty()
    store = Store(spark, output)
    assert_same_rows(
        store.read("patients"), make_df("patients", patients[:1] + patients[2:])
    )
    assert_same_rows(store.read("merged_patients"), [(*patients[1], None, 3)])
    assert_same_rows(
        store.read("appointments"),
        make_df("appointments", [(1, 3), *visits["appointments"][1:]]),
    )
    assert_same_rows(store.read(PROCEDURES).select("patient_id", "notes"), [(3, "x")])
