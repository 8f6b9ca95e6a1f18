"""Test that deleting rating-site users rewrites only the affected buckets, regardless of table size."""

from pathlib import Path

import pyarrow.parquet as pq

from reelcare.ratings import change_jobs
from reelcare.sources import partitions
from reelcare.sources.store import Store
from tests.support import (
    arrow_table,
    assert_same_rows,
    count_parquet_rows,
    collect_tuples,
    write_tables,
)


def test_user_delete_write_volume_does_not_scale_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "BUCKET_BYTES", 8_000)
    posts = [{"seq": seq, "form": "user_delete", "user_id": seq} for seq in (1, 2)]
    rows_written = []
    for num_users in (200, 2_000):
        ratings = [
            (rating_id, rating_id % num_users) for rating_id in range(10 * num_users)
        ] + [(-1, None), (-2, -7)]
        input_path = tmp_path / f"in{num_users}"
        output = str(tmp_path / f"out{num_users}")
        data_dir = write_tables(
            input_path,
            users=zip(range(num_users)),
            ratings=ratings,
            form_posts=posts[:1],
        )
        change_jobs.delete_users_cascade(spark, data_dir, output)
        count_before = count_parquet_rows([output])
        pq.write_table(
            arrow_table("form_posts", posts), input_path / "form_posts.parquet"
        )
        change_jobs.delete_users_cascade(spark, data_dir, output)
        rows_written.append(count_parquet_rows([output]) - count_before)
        expected = [rating for rating in ratings if rating[1] not in (1, 2)]
        assert_same_rows(
            Store(spark, output).read("ratings").select("id", "user_id"), expected
        )
    assert rows_written[1] < 3 * rows_written[0]


def test_reviews_after_delete_are_appended_without_rewriting_ratings(
    spark, messy_dir, output
):
    change_jobs.delete_users_cascade(spark, messy_dir, output)
    count_before = count_parquet_rows([Path(output, "ratings")])
    inserted_ids = collect_tuples(
        change_jobs.add_users_movies_reviews(spark, messy_dir, output)
        .select("rating_id")
        .dropna()
    )
    ratings = Store(spark, output).read("ratings").toArrow()
    assert inserted_ids and set(inserted_ids) <= set(collect_tuples(ratings, "id"))
    assert (
        count_parquet_rows([Path(output, "ratings")])
        == ratings.num_rows
        == count_before + len(inserted_ids)
    )
