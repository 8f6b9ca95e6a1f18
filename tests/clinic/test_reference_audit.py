"""Foreign key checks on bucketed indexes: correct results with no shuffle, bucket skew or stale reads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelcare.catalog import load_equivalent_sql
from reelcare.clinic.jobs import audit_clinic_references
from reelcare.clinic.queries import check_foreign_keys, check_procedure_ownership
from reelcare.clinic.references import get_large_table_links
from reelcare.sources import links
from reelcare.sources.buckets import BucketSpec
from reelcare.sources.links import ForeignKeyIndex, refresh_fk_indexes
from reelcare.sources.store import Output, Store
from tests.support import (
    arrow_table,
    assert_same_rows,
    counting_rows,
    make_df,
    run_sql,
    stopping_before_publish,
    write_tables,
)


@pytest.fixture
def small_buckets(monkeypatch, everything_is_large):
    monkeypatch.setattr(links, "ROWS_PER_BUCKET", 300)
    monkeypatch.setattr(links, "ROWS_PER_SHARD", 15)


def make_patient_fk_index(store):
    return ForeignKeyIndex(store, "appointments", "patient_id", "patients")


@pytest.mark.usefixtures("small_buckets")
def test_repeated_checks_match_sql_without_shuffle(spark, messy_dir, output):
    audit_clinic_references(spark, messy_dir, output)
    assert not spark.catalog.listTables(pattern="reelcare_*")
    with counting_rows(spark) as counts:
        ownership_violations = check_procedure_ownership(spark, output).toArrow()
        for index in get_large_table_links(Store(spark, output)):
            joined_df = index.joined()
            assert joined_df.toArrow().num_rows
            assert (
                "Exchange"
                not in joined_df._jdf.queryExecution().executedPlan().toString()
            )
    assert counts["read"] > 0 and counts["shuffled"] == 0
    assert_same_rows(
        ownership_violations,
        run_sql(load_equivalent_sql(check_procedure_ownership), messy_dir),
    )
    assert_same_rows(
        check_foreign_keys(spark, output),
        run_sql(load_equivalent_sql(check_foreign_keys), messy_dir),
    )
    audit_clinic_references(spark, messy_dir, output)
    assert Store(spark, output).version == 1


def test_change_is_visible_immediately_and_rebuilds_only_affected_indexes(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "in", patients=[{"id": 1}], appointments=[{"id": 5, "patient_id": 1}]
    )
    assert audit_clinic_references(spark, data_dir, output).toArrow().num_rows == 0
    before = Store(spark, output)
    before.commit({"patients": make_df("patients", [{"id": 2}])})
    assert_same_rows(
        check_foreign_keys(spark, output), [("appointments", 5, "patient_id", 1)]
    )

    violations_df = audit_clinic_references(spark, data_dir, output)
    assert_same_rows(violations_df, [("appointments", 5, "patient_id", 1, "missing")])
    after = Store(spark, output)
    rebuilt = {
        index.parent
        for index in get_large_table_links(after)
        if after.paths(index.name) != before.paths(index.name)
    }
    assert rebuilt == {"patients"}


def test_index_is_stale_after_interrupted_refresh_or_source_overwrite(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", appointments=[{"id": 5, "patient_id": 1}, {"id": 6}]
    )
    store = Store(spark, str(tmp_path / "the clinic's keys"), base=data_dir)
    with stopping_before_publish():
        refresh_fk_indexes(store, [make_patient_fk_index(store)])
    assert not make_patient_fk_index(store).is_current()
    refresh_fk_indexes(store, [make_patient_fk_index(store)])
    assert_same_rows(
        make_patient_fk_index(store).joined().select("id", "found"), [(5, False)]
    )

    pq.write_table(
        arrow_table("patients", [{"id": 1}]), tmp_path / "in" / "patients.parquet"
    )
    with pytest.raises(ValueError, match="not current"):
        make_patient_fk_index(store).joined()


@pytest.mark.usefixtures("small_buckets")
def test_matched_and_orphaned_hot_keys_are_spread_across_buckets(
    spark, tmp_path, output
):
    bookings = [{"id": i, "patient_id": (1, -1, i)[i % 3]} for i in range(3_000)]
    store = Store(
        spark,
        output,
        base=write_tables(tmp_path / "in", patients=[{"id": 1}], appointments=bookings),
    )
    refresh_fk_indexes(store, [index := make_patient_fk_index(store)])
    bucket_sizes = [
        pq.read_metadata(file).num_rows
        for file in Path(*store.paths(index.name)).glob("*.parquet")
    ]
    assert sum(bucket_sizes) == 3_000 and max(bucket_sizes) < 2 * links.ROWS_PER_BUCKET
    assert_same_rows(
        index.joined().select("id", "found"), [(i, i % 3 == 0) for i in range(3_000)]
    )


def test_bucketed_output_rejects_append():
    with pytest.raises(ValueError, match="published whole"):
        Output(make_df("id bigint", []), append=True, bucketing=BucketSpec(["id"], 2))
