"""Test that audience reports on the normalised tables scale their partition count with the number of ratings."""

from reelcare.catalog import load_equivalent_sql
from reelcare.operators import grouping
from reelcare.ratings import audience, queries, report_jobs
from tests.support import assert_same_rows, run_sql, write_tables


def test_published_cube_is_aggregated_in_bounded_partitions(
    spark, monkeypatch, tmp_path, output
):
    # The names and email addresses are synthetic.
    users = [
        (key, f"Ann Bell{key}", f"ann{key}@post.example", ("male", "female")[key % 2])
        for key in range(1, 61)
    ]
    movies = [
        (key, f"title {key}", 2000, f"a{key % 3}|b{key % 4}") for key in range(1, 14)
    ]
    ratings = [
        (key, key % 60 + 1, key % 13 + 1, key % 11 / 2, key) for key in range(1, 601)
    ]
    data_dir = write_tables(
        tmp_path / "flat", users=users, movies=movies, ratings=ratings
    )
    partition_counts = []

    def gather_by_spy(*args, **kwargs):
        repartitioned_df = grouping.gather_by(*args, **kwargs)
        partition_counts.append(repartitioned_df.rdd.getNumPartitions())
        return repartitioned_df

    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(audience, "gather_by", gather_by_spy)
    cube_df = report_jobs.normalised_report_run(spark, data_dir, output).filter(
        "report = 'genre_audience_cube'"
    )
    expected = run_sql(load_equivalent_sql(queries.genre_audience_cube), data_dir)
    assert_same_rows(cube_df.select(expected.column_names), expected)
    assert min(partition_counts) >= 20
