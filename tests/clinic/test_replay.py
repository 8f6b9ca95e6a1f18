"""Check that distributed replay exactly matches applying the posts sequentially. All personal data is synthetic."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from reelcare.clinic.monthly_table import MONTHLY_LAYOUT
from reelcare.clinic.replay import job, lanes
from reelcare.clinic.rules import PROCEDURES, RULES
from reelcare.sources.partitions import build_partitioned_output
from reelcare.sources.store import Layout, Store
from tests.clinic.one_by_one import TABLE_BY_ENTITY, ReferenceClinic
from tests.messy_data import generate_messy_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    load_rows,
    sample_dir,
    collect_tuples,
    write_tables,
)


def assert_replay_matches_reference(spark, tables, journal_df, output):
    reference = ReferenceClinic(tables)
    assert_same_rows(journal_df.select("seq", "applied"), reference.replay())
    for entity, table in TABLE_BY_ENTITY.items():
        assert_same_rows(
            Store(spark, output).read(table),
            arrow_table(table, reference.rows[entity].values()),
        )


EMPLOYEE_FIELDS = {
    "surname": "Bell",
    "name": "Ann",
    "specialization_id": "1",
    "salary_percentage": "40",
    "status": "active",
    "hire_date": "2026-01-01",
}
VISIT_FIELDS = {"patient_id": "1", "service_id": "1"}
HIRE_STEP = ("employee_save", {}, EMPLOYEE_FIELDS)


def make_small_clinic(steps, employees=((1,),), appointments=()):
    """Build tables with one patient, one service and a post for each ``(form, targets, fields)`` step."""
    tables = {
        "clinic_lookups": [(1, "specialization")],
        "patients": [(1,)],
        "services": [(1,)],
    }
    tables |= {
        "employees": employees,
        "appointments": appointments,
        "procedures_completed": [],
    }
    null_targets = dict.fromkeys(["employee_id", "appointment_id", "procedure_id"])
    posts = [
        {"seq": seq, "form": form, **null_targets, **targets, "fields": fields}
        for seq, (form, targets, fields, *_) in enumerate(steps)
    ]
    return {
        name: arrow_table(name, rows).to_pylist() for name, rows in tables.items()
    } | {"form_posts": posts}


def make_rekey_step(old_id, new_id):
    return "employee_rekey", {"employee_id": old_id, "new_employee_id": new_id}, None


def make_dependent_posts_scenario():
    """Return tables with order-dependent posts, and the expected error for each post."""
    booking = {
        **VISIT_FIELDS,
        "appointment_datetime": "2026-01-05T10:00",
        "status": "planned",
    }
    procedure = {
        **VISIT_FIELDS,
        "completion_date": "2026-01-05T10:30",
        "actual_price": "5",
        "linked_appointment": "12",
    }
    steps = [
        ("appointment_save", {"employee_id": 1}, booking, "slot_taken"),
        ("employee_rekey", {"employee_id": 1, "new_employee_id": 2}, None, ""),
        ("employee_delete", {"employee_id": 2}, None, "refused"),
        ("appointment_delete", {"employee_id": 1, "appointment_id": 10}, None, "id"),
        ("appointment_delete", {"employee_id": 2, "appointment_id": 10}, None, ""),
        ("employee_delete", {"employee_id": 2}, None, ""),
        (*HIRE_STEP, ""),
        ("appointment_save", {"employee_id": 3}, booking, ""),
        ("employee_rekey", {"employee_id": 3, "new_employee_id": 2}, None, ""),
        ("procedure_save", {"employee_id": 2}, procedure, ""),
        (
            "employee_dismiss",
            {"employee_id": 2},
            {"dismissal_date": "2025-12-31"},
            "dismissal_order",
        ),
    ]
    tables = make_small_clinic(
        steps, appointments=[(10, 1, 1, 1, datetime(2026, 1, 5, 10), "planned")]
    )
    return tables, [error for *_, error in steps]


@pytest.fixture
def lane_sizes(monkeypatch):
    """Record the number of events in each lane passed to ``job.decide``."""
    sizes, original_decide = [], job.decide

    def decide_spy(events_df):
        sizes.extend(
            size
            for (size,) in collect_tuples(
                events_df.groupBy(lanes.LANE_KEY).count(), "count"
            )
        )
        return original_decide(events_df)

    monkeypatch.setattr(job, "decide", decide_spy)
    return sizes


def test_replay_matches_reference_on_sample_tables(spark, output):
    data_dir = sample_dir("sf0.01")
    tables = {name: load_rows(data_dir, name) for name in [*RULES, "form_posts"]}
    assert_replay_matches_reference(
        spark, tables, job.replay_clinic_posts(spark, data_dir, output), output
    )


@pytest.mark.usefixtures("everything_is_large")
def test_sharding_hot_doctor_key_preserves_results(
    spark, monkeypatch, tmp_path, output, lane_sizes
):
    monkeypatch.setattr(lanes, "REQUESTS_PER_SHARD", 4)
    tables = generate_messy_tables(seed=2)
    journal_df = job.replay_clinic_posts(
        spark, write_tables(tmp_path / "data", **tables), output
    )
    assert len(lane_sizes) > 2 * len(tables["employees"])
    assert_replay_matches_reference(spark, tables, journal_df, output)


def test_rewrites_only_partitions_affected_by_posts_and_cascades(
    spark, tmp_path, output
):
    procedure = {
        **VISIT_FIELDS,
        "completion_date": "2025-12-05T10:30",
        "actual_price": "5",
    }
    steps = [
        make_rekey_step(1, 10),
        ("appointment_delete", {"employee_id": 2, "appointment_id": 2}, None),
        (
            "procedure_save",
            {"employee_id": 3},
            {**procedure, "linked_appointment": "3"},
        ),
        ("procedure_save", {"employee_id": 4, "procedure_id": 4}, procedure),
        ("procedure_delete", {"employee_id": 5, "procedure_id": 5}, None),
        ("employee_dismiss", {"employee_id": 6}, {"dismissal_date": "2026-01-02"}),
        ("employee_delete", {"employee_id": 7}, None),
    ]
    bookings = [
        (key, 1, key, 1, datetime(2025, key, 1), "planned") for key in range(1, 10)
    ]
    procedures = [(key, key, key, 1, 1, datetime(2025, key, 1)) for key in range(1, 10)]
    tables = make_small_clinic(steps, zip(range(1, 10)), bookings) | {
        PROCEDURES: arrow_table(PROCEDURES, procedures).to_pylist()
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    store = Store(spark, output, base=data_dir)
    id_layout = Layout("bucket", "int(pmod(id, 10))", ["id"], buckets=10)
    layouts = {
        "employees": id_layout,
        "appointments": id_layout,
        PROCEDURES: MONTHLY_LAYOUT,
    }
    store.commit(
        {
            name: build_partitioned_output(store.read(name), layout)
            for name, layout in layouts.items()
        }
    )

    assert_replay_matches_reference(
        spark, tables, job.replay_clinic_posts(spark, data_dir, output), output
    )
    months = [f"2025-{month:02}-01" for month in (1, 2, 4, 5, 12)]
    replayed_store = Store(spark, output)
    expected = {"employees": "016", "appointments": "123", PROCEDURES: months}
    for name, layout in layouts.items():
        changed_paths = set(store.paths(name)) ^ set(replayed_store.paths(name))
        assert replayed_store.layout(name) == layout
        assert {Path(path).name for path in changed_paths} == layout.folder_names(
            expected[name]
        )


def test_batched_replay_resumes_after_failure(spark, tmp_path, output):
    tables, expected_errors = make_dependent_posts_scenario()
    data_dir = write_tables(tmp_path / "data", **tables)
    original_replay_step = job._replay_step

    def fail_after_first_step(*args):
        original_replay_step(*args)
        raise OSError("stopped")

    with patch.object(job, "_replay_step", fail_after_first_step), pytest.raises(
        OSError, match="stopped"
    ):
        job.replay_clinic_posts(spark, data_dir, output, requests_per_lane=5)
    assert Store(spark, output).read(job.JOURNAL).count() == 5

    journal_df = job.replay_clinic_posts(spark, data_dir, output, requests_per_lane=5)
    assert [
        error for _, error in sorted(collect_tuples(journal_df, "seq", "errors"))
    ] == expected_errors
    assert_replay_matches_reference(spark, tables, journal_df, output)


def test_incremental_replay_preserves_earlier_outcomes_and_matches_full_replay(
    spark, tmp_path, output
):
    dismissal = (
        "employee_dismiss",
        {"employee_id": 2},
        {"dismissal_date": "2026-01-02"},
    )
    steps = [
        HIRE_STEP,
        dismissal,
        make_rekey_step(77, 900),
        HIRE_STEP,
        make_rekey_step(1, 902),
        HIRE_STEP,
    ]
    expected = [
        (0, True, 2),
        (1, True, 2),
        (2, False, 77),
        (3, True, 901),
        (4, True, 1),
        (5, True, 903),
    ]
    partial_dir, full_dir = (
        write_tables(tmp_path / str(count), **make_small_clinic(steps[:count]))
        for count in (3, 6)
    )
    for data_dir, output_dir, count in [
        (partial_dir, output, 3),
        (full_dir, output, 6),
        (full_dir, None, 6),
    ]:
        journal_df = job.replay_clinic_posts(spark, data_dir, output_dir)
        assert_same_rows(
            journal_df.select("seq", "applied", "record_id"), expected[:count]
        )


def test_insert_never_reuses_existing_id(spark, tmp_path, output):
    existing_ids = [(2**62 - 1,), (2**62,), (2**63 - 2,)]
    journal_df = job.replay_clinic_posts(
        spark,
        write_tables(
            tmp_path, **make_small_clinic([HIRE_STEP, HIRE_STEP], existing_ids)
        ),
        output,
    )
    assert_same_rows(
        journal_df.select("record_id", "errors"),
        [(2**63 - 1, ""), (None, "ids_exhausted")],
    )
    assert_same_rows(
        Store(spark, output).read("employees").filter("surname IS NULL").select("id"),
        existing_ids,
    )


def test_doctor_with_delete_requests_is_still_sharded(
    spark, monkeypatch, tmp_path, output, lane_sizes
):
    monkeypatch.setattr(lanes, "REQUESTS_PER_SHARD", 50)
    doctor = {"employee_id": 1}
    delete = ("employee_delete", {"employee_id": 1}, None)
    times = (
        f"2026-01-05T{hour:02}:{minute:02}" for hour in range(5) for minute in range(60)
    )
    bookings = [
        (
            "appointment_save",
            doctor,
            {**VISIT_FIELDS, "appointment_datetime": t, "status": "planned"},
        )
        for t in times
    ]
    booking_deletes = [
        ("appointment_delete", {**doctor, "appointment_id": key}, None)
        for key in range(1, 301)
    ]
    tables = make_small_clinic(
        [
            *bookings,
            delete,
            *booking_deletes[1:],
            delete,
            booking_deletes[0],
            delete,
            bookings[0],
            delete,
        ]
    )
    journal_df = job.replay_clinic_posts(
        spark, write_tables(tmp_path, **tables), output
    )
    assert len(lane_sizes) > 10 and max(lane_sizes) < 100
    delete_results = sorted(
        collect_tuples(journal_df.filter("form = 'employee_delete'"), "seq", "errors")
    )
    assert [errors for _, errors in delete_results] == ["refused", "refused", "", "id"]
    assert_replay_matches_reference(spark, tables, journal_df, output)
