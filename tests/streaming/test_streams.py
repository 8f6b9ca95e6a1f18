"""Streams reach the batch result whatever the arrival order, and through stops at the worst moments."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelcare.catalog import load_equivalent_sql
from reelcare.sources import files
from reelcare.sources.store import Store
from reelcare.streaming import clinic, landing, ratings
from tests.support import (
    arrow_table,
    assert_same_rows,
    counting_rows,
    make_df,
    count_parquet_rows,
    run_sql,
    stopping_before_publish,
    write_tables,
    write_text_files,
)

# For each job, the table that it keeps current and those that it reads as streams.
STREAMED_TABLES = {
    ratings.stream_movie_averages: ["movie_averages", "ratings"],
    ratings.stream_current_ratings: ["current_ratings", "ratings"],
    ratings.stream_daily_genre_activity: ["daily_genre_activity", "ratings"],
    clinic.stream_booking_admission: ["booking_decisions", "form_posts"],
    clinic.stream_completion_trigger: ["tracked_appointments", "procedures_completed"],
    clinic.stream_monthly_payroll: ["monthly_payroll", "procedures_completed"],
    clinic.stream_booking_fulfilment: [
        "booking_fulfilment",
        "appointments",
        "procedures_completed",
    ],
}


def write_part_file(data_dir, name, part, rows):
    folder = Path(data_dir, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), folder / f"{part}.parquet")


@contextmanager
def stopping_after_publish():
    """Stop a stream when a batch is published but Spark has not yet noted it as done."""
    create_text = files.create_text

    def publish_and_stop(*arguments):
        create_text(*arguments)
        raise OSError("stopped")

    with patch.object(files, "create_text", publish_and_stop), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        yield


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_rows_arrive_in_any_order_between_stops(
    spark, messy, messy_dir, tmp_path, output, job
):
    stored, *streamed = STREAMED_TABLES[job]
    data_dir = write_tables(tmp_path / "data", **messy)
    for name in streamed:
        Path(data_dir, f"{name}.parquet").unlink()
        Path(data_dir, f"{name}.parquet").mkdir()

    def arrive(part):
        for name in streamed:
            write_part_file(
                data_dir,
                name,
                part,
                Random(name).sample(messy[name], len(messy[name]))[part::3],
            )

    arrive(0)
    job(spark, data_dir, output)
    arrive(1)
    with stopping_after_publish():
        job(spark, data_dir, output)
    arrive(2)
    expected = run_sql(load_equivalent_sql(job), messy_dir)
    assert_same_rows(job(spark, data_dir, output, files_per_batch=1), expected)
    assert_same_rows(
        Store(spark, output).read(stored).select(expected.column_names), expected
    )
    assert count_parquet_rows(Store(spark, output).paths(stored)) == len(expected)


def test_text_files_that_land_are_each_loaded_once(
    spark, messy, messy_dir, tmp_path, output
):
    job = landing.stream_rating_files
    folder = write_text_files(
        tmp_path / "landing",
        (line for line in messy["dataset_lines"] if line["folder"] == "a"),
    )
    with stopping_before_publish():
        job(spark, folder, output)
    write_text_files(
        tmp_path / "landing",
        (line for line in messy["dataset_lines"] if line["folder"] != "a"),
    )
    expected = run_sql(load_equivalent_sql(job), messy_dir)
    assert_same_rows(job(spark, folder, output), expected)
    assert_same_rows(job(spark, folder, output), expected)
    store = Store(spark, output)
    assert store.read("landed_ratings").count() == sum(expected["accepted"].to_pylist())
    assert store.read("rejected_rating_lines").filter("reason <> ''").count() == sum(
        expected["rejected"].to_pylist()
    )


@pytest.mark.parametrize(
    ("order", "halfway"), [((0, 1), (2, 0, 3.0)), ((1, 0), (0, 2, 0.0))]
)
def test_a_file_may_be_spread_over_batches(spark, tmp_path, output, order, halfway):
    text = ["userId;movieId;rating", *(f"1;2;{stars}" for stars in range(1, 6))]
    lines = [(no, "a", "ratings.csv", no, line) for no, line in enumerate(text, 1)]
    job = landing.stream_rating_files
    for part, counts in zip(order, [halfway, (5, 0, 15.0)]):
        write_part_file(tmp_path / "data", "dataset_lines", part, lines[3 * part :][:3])
        assert_same_rows(
            job(spark, str(tmp_path / "data"), output), [("a", "ratings.csv", *counts)]
        )
    stored = Store(spark, output).read_all(
        "landed_ratings", "rejected_rating_lines", "waiting_rating_lines"
    )
    assert [table.count() for table in stored] == [5, 0, 0]


@pytest.mark.parametrize(
    "job", [clinic.stream_completion_trigger, clinic.stream_booking_fulfilment]
)
def test_a_small_batch_reads_little_of_a_long_history(spark, tmp_path, output, job):
    noon = datetime(2025, 1, 1, 12)
    data_dir = tmp_path / "data"
    history = Random(1).sample(range(40_000), 40_000)
    for part, keys in enumerate([history, [40_000]]):
        write_part_file(
            data_dir,
            "appointments",
            part,
            [(key, 1, 1, 1, noon, "planned") for key in keys],
        )
        write_part_file(
            data_dir,
            "procedures_completed",
            part,
            [(key, key // 2, 1, 1, 1, noon) for key in keys],
        )
        stored = count_parquet_rows([output])
        with counting_rows(spark) as rows:
            job(spark, str(data_dir), output)
    assert 0 < rows["read"] < 4_000
    assert 0 < count_parquet_rows([output]) - stored < 4_000


def test_a_stream_reads_a_store_and_the_files_arriving_in_its_base(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "data", movies=[(1, "Old title")], ratings=[(1, 1, 1, 4.0, 10)]
    )
    renamed = Store(spark, str(tmp_path / "renamed"), base=data_dir)
    renamed.commit({"movies": make_df("movies", [(1, "New title")])})
    assert_same_rows(
        ratings.stream_movie_averages(spark, renamed.root, output),
        [(1, "New title", 1, 4.0, 10)],
    )


def test_a_published_table_is_refused_as_a_stream(spark, tmp_path, output):
    published = Store(spark, str(tmp_path / "published"))
    published.commit({"ratings": make_df("ratings", [(1, 1, 1, 4.0, 10)])})
    with pytest.raises(ValueError, match="cannot be streamed"):
        ratings.stream_current_ratings(spark, published.root, output)


def test_a_stream_can_be_kept_running(spark, messy_dir, output):
    job = ratings.stream_current_ratings
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, messy_dir, output, every="1 second")
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            assert query.isActive
            query.stop()
    assert_same_rows(running.result(), run_sql(load_equivalent_sql(job), messy_dir))


def test_a_run_of_many_batches_leaves_one_copy_of_its_table(spark, tmp_path, output):
    for part in range(4):
        write_part_file(
            tmp_path / "data",
            "ratings",
            part,
            [(10 * part + user, user, 1, 4.0, part) for user in range(10)],
        )
    current = ratings.stream_current_ratings(
        spark, str(tmp_path / "data"), output, files_per_batch=1
    )
    assert_same_rows(current, [(user, 1, 30 + user, 4.0, 3) for user in range(10)])
    assert Store(spark, output).version == 4 and count_parquet_rows([output]) == 10
