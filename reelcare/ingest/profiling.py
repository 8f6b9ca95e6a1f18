"""Profiling and data quality checks for source files before they are published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.text import split_list
from reelcare.ingest.loaders import LAYOUTS, get_candidate_file_names
from reelcare.operators.joins import join_derived, union_with_label
from reelcare.plans.scratch import materialize
from reelcare.sources.delimited import DELIMITERS, parse_file_headers, split_raw_fields
from reelcare.sources.lines import FILE_KEY


def profile_files(lines: DataFrame) -> DataFrame:
    """Report each table file's dialect, whether it would be loaded, and its counts of empty, short and long lines."""
    table_lines = lines.filter(
        F.col("file_name").isin(get_candidate_file_names(*LAYOUTS))
    )
    table_window = Window.partitionBy("folder", F.substring_index("file_name", ".", 1))
    headers = parse_file_headers(
        table_lines, list(DELIMITERS.values()), trim=True
    ).select(
        *FILE_KEY,
        "header_no",
        "delimiter",
        (F.col("file_name") == F.min("file_name").over(table_window)).alias("chosen"),
        F.array_join("names", ",").alias("header"),
        F.size("names").alias("expected"),
    )
    # ``width`` is the field count: null for the header line and 0 for an empty line.
    field_count = F.when(F.col("line") == "", 0).otherwise(
        F.size(split_raw_fields(F.col("line"), F.col("delimiter")))
    )
    lines_with_width = table_lines.join(materialize(headers), FILE_KEY).withColumn(
        "width", F.when(F.col("line_no") > F.col("header_no"), field_count)
    )
    profile = lines_with_width.groupBy(*FILE_KEY, "chosen", "delimiter", "header").agg(
        F.expr("count_if(width > 0) AS records"),
        F.expr("count_if(width = 0) AS empty_lines"),
        F.expr("count_if(width > 0 AND width < expected) AS short_records"),
        F.expr("count_if(width > expected) AS long_records"),
    )
    return profile.replace(
        {character: name for name, character in DELIMITERS.items()}, subset="delimiter"
    )


def find_out_of_vocabulary_values(
    movies: DataFrame, users: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Return the genres and occupations in loaded rows that are missing from their folder's vocabulary, with row counts.

    Each folder is checked only against the vocabularies it provides.
    """
    used_values = {
        "genres": movies.select(
            "folder",
            F.explode(F.array_distinct(split_list(F.col("genres")))).alias("name"),
        ),
        "occupation": users.selectExpr("folder", "occupation AS name").dropna(),
    }
    vocabulary_key = ["folder", "vocabulary"]
    entry_key = ["folder", "vocabulary", "name"]
    value_counts = (
        union_with_label(used_values, "vocabulary")
        .groupBy(entry_key)
        .agg(F.count("*").alias("row_count"))
    )
    return join_derived(
        value_counts.join(vocabularies, entry_key, "left_anti"),
        vocabularies.select(vocabulary_key).distinct(),
        vocabulary_key,
    )
