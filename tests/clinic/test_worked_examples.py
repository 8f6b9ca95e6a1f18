"""Check reports and validators against hand-computed results for a small synthetic clinic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelcare.clinic import queries
from tests.support import assert_same_rows, write_tables

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
BOOKED = datetime(2025, 1, 10, 9, 0)
LATER = datetime(2026, 1, 1)
EMPLOYEE_FIELDS = {
    "surname": " Cole\t",
    "name": "Di",
    "specialization_id": "1",
    "salary_percentage": "1e2",
}
EMPLOYEE_FIELDS |= {"hire_date": "2024-02-29", "status": "active"}
VISIT_FIELDS = {"patient_id": "1", "service_id": "1"}
APPOINTMENT_FIELDS = {
    **VISIT_FIELDS,
    "appointment_datetime": "2025-01-10T09:00",
    "status": "planned",
}
PROCEDURE_FIELDS = {
    **VISIT_FIELDS,
    "completion_date": "2025-01-10 09:30:15",
    "actual_price": ".5",
    "linked_appointment": "001",
}
# Test cases for each form, as (targets, fields, expected errors).
POST_CASES = {
    "employee_save": [
        ({}, EMPLOYEE_FIELDS, ""),
        (
            {},
            {
                **EMPLOYEE_FIELDS,
                "salary_percentage": "100.004",
                "dismissal_date": "never",
            },
            "",
        ),
        (
            {},
            {**EMPLOYEE_FIELDS, "salary_percentage": "0.004", "specialization_id": "2"},
            "specialization,salary",
        ),
        (
            {},
            {**EMPLOYEE_FIELDS, "hire_date": "2025-02-29", "status": "dismissed"},
            "hire_date,dismissal_date",
        ),
        (
            {},
            {**EMPLOYEE_FIELDS, "status": "dismissed", "dismissal_date": "2024-02-28"},
            "dismissal_order",
        ),
        (
            {"employee_id": 9},
            {"status": "Active"},
            "id,surname,name,specialization,salary,hire_date,status",
        ),
    ],
    "appointment_save": [
        ({"employee_id": 1, "appointment_id": 1}, APPOINTMENT_FIELDS, ""),
        ({"employee_id": 1}, APPOINTMENT_FIELDS, "slot_taken"),
        ({"employee_id": 1}, {**APPOINTMENT_FIELDS, "status": "cancelled"}, ""),
        ({"employee_id": 2}, APPOINTMENT_FIELDS, ""),
        ({"employee_id": 1}, {**APPOINTMENT_FIELDS, "patient_id": "01"}, "patient"),
        (
            {"employee_id": 2, "appointment_id": 1},
            {**APPOINTMENT_FIELDS, "appointment_datetime": "2025-01-10T24:00"},
            "id,time",
        ),
        ({}, None, "doctor,patient,service,time,status"),
    ],
    "procedure_save": [
        ({"employee_id": 1}, PROCEDURE_FIELDS, ""),
        (
            {"employee_id": 2},
            {**PROCEDURE_FIELDS, "linked_appointment": " ", "actual_price": "0"},
            "",
        ),
        ({"employee_id": 2, "procedure_id": 1}, PROCEDURE_FIELDS, "id,appointment"),
        (
            {"employee_id": 1},
            {**PROCEDURE_FIELDS, "actual_price": "1e16", "linked_appointment": "+1"},
            "appointment,price",
        ),
        (
            {"employee_id": 9},
            {"actual_price": "-1"},
            "doctor,patient,service,price,time",
        ),
    ],
}
REQUESTS = [
    {"seq": 1, "form": "appointment_delete", "appointment_id": 1, "employee_id": 1},
    {"seq": 2, "form": "appointment_delete", "appointment_id": 1, "employee_id": 2},
    {"seq": 3, "form": "procedure_delete", "procedure_id": 4, "employee_id": 2},
    *(
        {"seq": 3 + doctor_id, "form": "employee_delete", "employee_id": doctor_id}
        for doctor_id in (1, 2, 3)
    ),
]
SAVE_CASES = list(
    enumerate(
        ((form, *post) for form, posts in POST_CASES.items() for post in posts), 100
    )
)
SUBMITTED_POSTS = [
    {"seq": seq, "form": form, **targets, "fields": fields}
    for seq, (form, targets, fields, _) in SAVE_CASES
]
CLINIC_TABLES = {
    "clinic_lookups": [(1, "specialization", "Surgery"), (2, "category", "Care")],
    "employees": [
        (1, "Bell", "Ann", " Lee ", 1, Decimal(40), date(2020, 1, 1), None, "active"),
        (
            2,
            "Ames",
            "Bo",
            " ",
            2,
            Decimal(50),
            date(2024, 12, 31),
            date(2025, 1, 31),
            "active",
        ),
    ],
    "patients": [(1, "Dunn", "Eve"), (2, None, None)],
    "services": [
        (1, "Polish", 2, 30, Decimal(100)),
        (2, "Check", 2, 30, None),
        (3, "Spare", 2, 30, Decimal(1)),
    ],
    "appointments": [
        (1, 1, 1, 1, BOOKED, "planned"),
        (2, 1, 2, 1, BOOKED, "cancelled"),
        (3, 1, 1, 1, datetime(2025, 1, 11), "planned"),
        (4, 1, 1, 1, LATER, "planned"),
    ],
    "procedures_completed": [
        (1, 1, 1, 1, 1, datetime(2024, 12, 31, 23), Decimal(80)),
        (2, 2, 1, 1, 1, datetime(2025, 1, 5), Decimal(110)),
        (3, None, 1, 2, 2, datetime(2025, 2, 5), Decimal(-5)),
        (4, 99, 2, 99, 2, datetime(2024, 12, 1), None),
    ],
    "form_posts": 2 * (REQUESTS + SUBMITTED_POSTS),
}
EXPECTED = {
    queries.pick_lists: [
        ("employees", 2, None, 1, "Ames Bo"),
        ("employees", 1, None, 2, "Bell Ann Lee"),
        ("patients", 2, None, 1, ""),
        ("patients", 1, None, 2, "Dunn Eve"),
        ("services", 2, None, 1, "Check"),
        ("services", 1, None, 2, "Polish"),
        ("services", 3, None, 3, "Spare"),
        ("specializations", 1, None, 1, "Surgery"),
        ("bookings", 4, 1, 1, "2026-01-01 00:00:00"),
        ("bookings", 3, 1, 2, "2025-01-11 00:00:00"),
        ("bookings", 1, 1, 3, "2025-01-10 09:00:00"),
        ("bookings", 2, 2, 1, "2025-01-10 09:00:00"),
    ],
    queries.lookup_owned_records: [
        (1, "appointment_delete", 1, True, BOOKED, "Polish", "Dunn Eve"),
        (2, "appointment_delete", 1, False, None, None, None),
        (3, "procedure_delete", 4, False, None, None, None),
    ],
    queries.doctor_cards: [
        (4, 1, True, "Bell Ann Lee", "Surgery"),
        (5, 2, False, None, None),
        (6, 3, False, None, None),
    ],
    queries.prefill_edit_forms: [
        ("appointment_save", 106, *field)
        for field in {**APPOINTMENT_FIELDS, "notes": ""}.items()
    ],
    queries.revenue_rollup: [
        ("month", 2, DECEMBER, "Care", 1, 80),
        ("month", 2, JANUARY, "Care", 1, 110),
        ("month", 2, FEBRUARY, "Care", 1, -5),
        ("month", None, DECEMBER, None, 1, 0),
        ("category", 2, None, "Care", 3, 185),
        ("category", None, None, None, 1, 0),
        ("total", None, None, None, 4, 185),
    ],
    queries.service_revenue_ranking: [
        (1, 2, 2, 190, 10, 1, 1),
        (3, 2, 0, 0, 0, 0, 2),
        (2, 2, 1, -5, None, 0, 3),
    ],
    queries.patient_cohort_retention: [
        (DECEMBER, 0, 2, 2, 80),
        (DECEMBER, 1, 2, 1, 110),
        (DECEMBER, 2, 2, 1, -5),
    ],
    queries.booking_outcomes: [
        (1, JANUARY, 2, 0, 1, 1, 0),
        (2, JANUARY, 1, 1, 0, 0, 0),
        (1, LATER.date(), 1, 0, 0, 0, 1),
    ],
    queries.check_procedure_ownership: [
        (2, 2, 1, 2, "other_doctor"),
        (4, 99, 2, None, "missing"),
    ],
    queries.deletable_clinic_records: [
        ("patients", 1, 4, 2, 0, 0, False),
        ("patients", 2, 0, 2, 0, 0, False),
        ("services", 1, 4, 2, 0, 0, False),
        ("services", 2, 0, 1, 0, 0, False),
        ("services", 3, 0, 0, 0, 0, True),
        ("specializations", 1, 0, 0, 1, 0, False),
        ("service_categories", 2, 0, 0, 0, 3, False),
    ],
}


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clinic"), **CLINIC_TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_returns_expected_rows(spark, clinic, job):
    assert_same_rows(job(spark, clinic), EXPECTED[job])


@pytest.mark.parametrize("kind", ["employee", "appointment", "procedure"])
def test_validator_returns_expected_errors(spark, clinic, kind):
    expected = [
        (seq, not errors, errors)
        for seq, (form, _, _, errors) in SAVE_CASES
        if form == f"{kind}_save"
    ]
    assert_same_rows(
        getattr(queries, f"validate_{kind}_posts")(spark, clinic), expected
    )


def test_year_to_date_resets_in_january(spark, clinic):
    busy_doctor_rows = [
        (1, DECEMBER, 1, 80, 80),
        (1, JANUARY, 1, 110, 110),
        (1, FEBRUARY, 1, -5, 105),
    ]
    idle_doctor_rows = [
        (2, DECEMBER, 1, 0, 0),
        (2, JANUARY, 0, 0, 0),
        (2, FEBRUARY, 0, 0, 0),
    ]
    assert_same_rows(
        queries.doctor_month_grid(spark, clinic, DECEMBER, date(2025, 2, 28)),
        busy_doctor_rows + idle_doctor_rows,
    )


def test_headcount_includes_changes_on_last_day_of_month(spark, clinic):
    expected = [
        (1, DECEMBER, 0, 0, 1),
        (1, JANUARY, 0, 0, 1),
        (2, DECEMBER, 1, 0, 1),
        (2, JANUARY, 0, 1, 0),
    ]
    assert_same_rows(
        queries.staff_headcount(spark, clinic, DECEMBER, date(2025, 1, 31)), expected
    )


def test_profile_and_working_hours_filter_by_doctor(spark, clinic):
    assert_same_rows(
        queries.doctor_cards(spark, clinic, "1"),
        [(None, 1, True, "Bell Ann Lee", "Surgery")],
    )
    assert [
        queries.doctor_working_hours(spark, clinic, doctor_id).count()
        for doctor_id in "12"
    ] == [3, 0]
