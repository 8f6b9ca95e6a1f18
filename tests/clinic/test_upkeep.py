"""Partition rewrites and ID assignment across incremental runs on synthetic clinic data."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from reelcare.catalog import load_equivalent_sql
from reelcare.clinic import change_jobs, monthly_table
from reelcare.clinic.rules import PROCEDURES
from reelcare.sources import files, partitions
from reelcare.sources.store import Store
from tests.support import (
    assert_same_rows,
    count_parquet_rows,
    run_sql,
    collect_tuples,
    write_tables,
)

PARENT_TABLES = {
    "employees": [{"id": 1}, {"id": 2}],
    "patients": [{"id": 1}],
    "services": [{"id": 1}],
}
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def procedure(procedure_id, month, price=10):
    return (
        procedure_id,
        None,
        1,
        1,
        1,
        month and datetime(2025, month, 5),
        Decimal(price),
    )


def save(seq, day, procedure_id, month, price=10, link=None):
    fields = {
        "patient_id": "1",
        "service_id": "1",
        "linked_appointment": link,
        "actual_price": str(price),
    }
    fields["completion_date"] = f"2025-{month:02}-05 00:00"
    return {
        **delete(seq, day, procedure_id),
        "form": "procedure_save",
        "fields": fields,
    }


def delete(seq, day, procedure_id, doctor=1):
    post = {"seq": seq, "posted_at": datetime(2026, 1, day), "form": "procedure_delete"}
    return {**post, "procedure_id": procedure_id, "employee_id": doctor}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    initial_rows = [
        procedure(1, 1),
        procedure(2, 1),
        procedure(3, 2),
        procedure(4, None),
        procedure(9, 3),
    ]
    first_run = [delete(20, 1, 9), save(21, 10, 1, 1), delete(22, 3, 2, doctor=2)]
    second_run = [
        save(1, 11, None, 4, link="7"),
        save(2, 12, 3, 4, 5),
        save(3, 12, None, 1),
        delete(0, 20, 11),
    ]
    third_run = [
        save(4, 21, None, 4),
        save(5, 22, 10, 4, 1),
        save(6, 23, 9, 3),
        save(4, 21, None, 4),
    ]
    tables = {
        PROCEDURES: initial_rows,
        "form_posts": first_run + second_run + third_run,
        **PARENT_TABLES,
    }
    return write_tables(
        tmp_path_factory.mktemp("clinic"),
        appointments=[(7, 1, 1, 1, None, "planned")],
        **tables,
    )


EXPECTED_METRICS = [
    (1, JANUARY, 0, 0, 0, 2, 20, 2, 9),
    (1, FEBRUARY, 0, 0, 0, 1, 10, 3, 9),
    (1, MARCH, 0, 1, 0, 0, 0, None, 9),
    (2, JANUARY, 0, 0, 0, 2, 20, 2, 11),
    (2, FEBRUARY, 0, 1, 0, 0, 0, None, 11),
    (2, APRIL, 2, 0, 0, 2, 15, 10, 11),
    (3, JANUARY, 0, 0, 0, 2, 20, 2, 12),
    (3, APRIL, 1, 0, 1, 3, 16, 12, 12),
    *(
        (run_no, None, 0, 0, 0, 1, 10, 4, high_water_mark)
        for run_no, high_water_mark in [(1, 9), (2, 11), (3, 12)]
    ),
]


def test_three_runs_match_expected_metrics_after_failure_and_retry(
    spark, data_dir, output
):
    job = monthly_table.maintain_procedures_by_month
    original_create_text = files.create_text

    def fail_on_second_run(session, directory, name, text):
        if Store(spark, output).version == 1:
            raise OSError("stopped")
        original_create_text(session, directory, name, text)

    with patch.object(files, "create_text", fail_on_second_run), pytest.raises(
        OSError, match="stopped"
    ):
        job(spark, data_dir, output)
    for metrics in (
        job(spark, data_dir, output),
        job(spark, data_dir, output),
        run_sql(load_equivalent_sql(job), data_dir),
    ):
        assert_same_rows(metrics, EXPECTED_METRICS)
    store = Store(spark, output)
    expected_months = [
        (1, JANUARY),
        (2, JANUARY),
        (3, APRIL),
        (4, None),
        (10, APRIL),
        (12, APRIL),
    ]
    assert_same_rows(
        store.read_partitions(PROCEDURES).select("id", "month"), expected_months
    )
    assert_same_rows(
        store.read("rejected_posts").select("seq", "errors"),
        [(22, "unknown"), (6, "id")],
    )
    assert (
        collect_tuples(store.read("appointments"), "status") == [("done",)]
        and store.version == 3
    )


def test_incremental_run_does_not_rewrite_unaffected_month_partitions(
    spark, data_dir, output
):
    monthly_table.publish_procedures_by_month(spark, data_dir, output)
    published_paths = set(Store(spark, output).paths(PROCEDURES))
    metrics_df = monthly_table.apply_procedure_posts(
        spark, data_dir, output, before=datetime(2026, 1, 11)
    )
    assert_same_rows(metrics_df, [row for row in EXPECTED_METRICS if row[0] == 1])
    unchanged = {
        Path(path).name
        for path in published_paths.intersection(Store(spark, output).paths(PROCEDURES))
    }
    assert unchanged == monthly_table.MONTHLY_LAYOUT.folder_names(["2025-02-01", None])


def test_single_post_write_amplification_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "BUCKET_BYTES", 16_000)

    def measure_rows_written(size):
        data_dir = tmp_path / f"data{size}"
        output = str(tmp_path / f"output{size}")
        tables = {
            PROCEDURES: [procedure(key, 1) for key in range(size)],
            **PARENT_TABLES,
        }
        change_jobs.delete_procedures(
            spark,
            write_tables(data_dir, form_posts=[delete(1, 1, 0)], **tables),
            output,
        )
        write_tables(data_dir, form_posts=[save(2, 1, 5, 2)], **tables)
        rows_before = count_parquet_rows([Path(output, PROCEDURES)])
        saved_df = change_jobs.save_procedure_posts(spark, str(data_dir), output)
        assert saved_df.filter("change = 'kept'").count() == size - 2
        return count_parquet_rows([Path(output, PROCEDURES)]) - rows_before

    assert 0 < measure_rows_written(100_000) < 2 * measure_rows_written(10_000) < 10_000


@pytest.mark.parametrize("fresh_ids, new_id", [(False, 2), (True, 10)])
def test_deleting_max_id_lowers_next_id_only_without_fresh_ids(
    spark, tmp_path, output, fresh_ids, new_id
):
    tables = {
        PROCEDURES: [procedure(1, 1), procedure(9, 1)],
        "form_posts": [delete(1, 1, 9), save(2, 1, None, 1)],
    }
    data_dir = write_tables(tmp_path / "data", **tables, **PARENT_TABLES)
    change_jobs.delete_procedures(spark, data_dir, output)
    saved_df = change_jobs.save_procedure_posts(spark, data_dir, output, fresh_ids)
    assert_same_rows(
        saved_df.select("id", "change"), [(1, "kept"), (new_id, "inserted")]
    )
