"""Test load jobs against files on disk. The contents are synthetic, and some are deliberately malformed."""

import pytest

from reelcare.catalog import load_equivalent_sql
from reelcare.ingest import jobs
from reelcare.ratings import queries
from reelcare.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_sql,
    stopping_before_publish,
    write_text_files,
)

LOAD_JOBS = {
    "movies": jobs.load_movie_files,
    "ratings": jobs.load_rating_files,
    "tags": jobs.load_tag_files,
    "users": jobs.load_user_files,
}


def test_text_file_load_matches_archive_load(spark, messy, messy_dir, tmp_path, output):
    input_dir = write_text_files(tmp_path / "delivery", messy["dataset_lines"])
    summary_df = jobs.ratings_db_refresh(spark, input_dir, output)
    assert_same_rows(
        summary_df, run_sql(load_equivalent_sql(jobs.ratings_db_refresh), messy_dir)
    )
    for table, load_job in LOAD_JOBS.items():
        assert_same_rows(
            Store(spark, output).read(table),
            run_sql(load_equivalent_sql(load_job), messy_dir),
        )


def test_movie_load_casts_types_assigns_ids_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    lines = ["\ufeffmovieId; title ;year", '7;"Rib; The (1999)";', "07;Copy;", "90;;"]
    lines += ["x;No id (2001);20x1", "", ";Last"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "movies.csv").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "in" / "movies.txt").write_text("id,title\n1,Passed over")
    assert_same_rows(
        jobs.load_movie_files(spark, str(tmp_path / "in"), output),
        [
            (".", 7, "Rib; The (1999)", 1999, None),
            (".", 8, "No id (2001)", None, None),
            (".", 9, "Last", None, None),
        ],
    )
    assert_same_rows(
        Store(spark, output).read("rejected_movies"),
        [
            (".", "movies.csv", 3, "07;Copy;", "id_repeated"),
            (".", "movies.csv", 4, "90;;", "title_missing"),
        ],
    )


def test_reports_require_selecting_one_loaded_dataset(spark, tmp_path, output):
    for dataset, title in {"north": "Old (1999)", "south": "New (2020)"}.items():
        (tmp_path / "in" / dataset).mkdir(parents=True)
        (tmp_path / "in" / dataset / "movies.csv").write_text(f"id,title\n1,{title}\n")
    jobs.load_movie_files(spark, str(tmp_path / "in"), output)
    assert_same_rows(
        queries.newest_movies(spark, f"{output}#north"), [(1, "Old (1999)", 1999)]
    )
    with pytest.raises(ValueError, match="name one"):
        queries.newest_movies(spark, output)


def test_load_overwrites_previous_load_unless_interrupted(spark, tmp_path, output):
    def write_genres(dir_name, content):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "genres.txt").write_text(content)
        return str(tmp_path / dir_name)

    old_dir = write_genres("old", "Fable\nHeist\n")
    new_dir = write_genres("new", "Satire\n\n Satire\n")
    jobs.load_vocabularies(spark, old_dir, output)
    with stopping_before_publish():
        jobs.load_vocabularies(spark, new_dir, output)
    assert_same_rows(
        Store(spark, output).read("genres"), [(".", 1, "Fable"), (".", 2, "Heist")]
    )
    jobs.load_vocabularies(spark, new_dir, output)
    assert_same_rows(Store(spark, output).read("genres"), [(".", 1, "Satire")])
    assert Store(spark, output).read("occupation").isEmpty()
