"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken 2003), in pure Spark SQL.

A window is ``min_run`` lines, or fewer if they contain ``min_words`` words (e.g. one or two paragraphs). The minimum
line hash in each window is a fingerprint, so identical runs of that size are guaranteed to share one. Positions with
a repeated fingerprint are extended in both directions to the surrounding runs. Each run is then joined only to its
first occurrence rather than to every other one, so even a run found in a third of all documents costs just one row
per document. Longer duplicates are chains of these runs.

Shorter runs can repeat by chance, so they are treated as windows only if they are boilerplate: they contain at least
a few words and occur in many documents across the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.expressions import let, prefix_scan
from reelcare.llm.identity import DOC_KEY, key_columns, keyed, flatten_doc_struct
from reelcare.operators.joins import join_derived
from reelcare.plans.scratch import materialize, release, transient_shuffles

# Runs of one or two words, such as "Yes." or "end if", are common but are not boilerplate.
BOILERPLATE_WORDS = 3


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, min_words: int = 50, min_docs: int = 10
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``, keeping all rows and columns.

    A line is removed if it is part of a run of at least ``min_run`` lines or ``min_words`` words that also starts
    earlier, in the same document or one with a lower id. Runs found in at least ``min_docs`` documents need only three
    words. Null ids sort last, and ties are broken by text hash. Rows with the same id and text count as one document
    and get the same result. Lines are split on line feeds and trimmed before comparison; words are split on
    whitespace. Blank lines neither count toward nor break a run, and are removed only from inside a removed run. Null
    and empty texts are unchanged and have zero lines. Empty input produces empty output, and existing ``n_lines`` or
    ``n_removed`` columns are overwritten.
    """
    cleaned = _strip_repeated_lines(docs, min_run, min_words, min_docs)
    return flatten_doc_struct(
        cleaned, {name: F.col(name) for name in ("n_lines", "n_removed")}
    )


def drop_duplicate_lines(
    docs: DataFrame, min_run: int = 3, min_words: int = 50, min_docs: int = 10
) -> DataFrame:
    """Like ``remove_repeated_lines``, but return only the input columns and drop rows left blank by deduplication."""
    cleaned = _strip_repeated_lines(docs, min_run, min_words, min_docs)
    return cleaned.filter(
        (F.col("n_removed") == 0) | F.col("doc.text").rlike(r"\S")
    ).select("doc.*")


def _strip_repeated_lines(
    docs: DataFrame, min_run: int, min_words: int, min_docs: int
) -> DataFrame:
    if min(min_run, min_words, min_docs) < 1:
        raise ValueError("min_run, min_words and min_docs must be positive")
    with transient_shuffles(docs.sparkSession):
        short_runs = materialize(_find_short_runs(docs, min_run, min_words))
        boilerplate = materialize(_find_duplicate_boilerplate(short_runs, min_docs))
    release(short_runs)
    with transient_shuffles(docs.sparkSession):
        fingerprints = materialize(_compute_fingerprints(docs, min_run, min_words))
        duplicates = _find_duplicate_runs(fingerprints, min_run, min_words).unionByName(
            boilerplate
        )
        spans = materialize(
            duplicates.groupBy(*DOC_KEY).agg(
                F.sort_array(F.collect_set("cut")).alias("cuts")
            )
        )
    release(fingerprints, boilerplate)
    text, lines = F.col("doc.text"), F.col("lines")
    # The spans table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    rows = (
        keyed(docs)
        .join(spans.hint("shuffle_hash"), DOC_KEY, "left")
        .withColumn("lines", F.split(text, "\n"))
    )
    retained_lines = let(
        _build_removal_mask(F.col("cuts")),
        lambda mask: F.filter(lines, lambda _, i: ~F.get(mask, i).eqNullSafe(True)),
    )
    rows = rows.withColumn("kept", F.when(F.col("cuts").isNotNull(), retained_lines))
    return rows.select(
        F.col("doc")
        .withField("text", F.coalesce(F.array_join("kept", "\n"), text))
        .alias("doc"),
        F.when(text != "", F.size(lines)).otherwise(0).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(lines) - F.array_size("kept"), F.lit(0))
        .cast("bigint")
        .alias("n_removed"),
    )


def _extract_nonblank_lines(max_word_count: int) -> Column:
    """Return each non-blank line's ``hash``, line ``number`` and ``words`` count, capped at ``max_word_count``."""

    def parse_line(line: Column, line_number: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r\f\v"))
        word_count = F.size(F.split(content, r"\s+", max_word_count))
        line_info = F.struct(
            F.xxhash64(content).alias("hash"),
            line_number.alias("number"),
            word_count.alias("words"),
        )
        return F.when(line.rlike(r"\S"), line_info)

    return F.array_compact(F.transform(F.split("text", "\n"), parse_line))


def _compute_fingerprints(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return one row per selected line: its ``fingerprint`` and its context's ``hashes``, ``numbers`` and ``words``."""

    def select_fingerprints(lines: Column) -> Column:
        def find_rightmost_min(start: Column, length: int) -> Column:
            positions = [start + shift for shift in range(length)]
            sort_keys = (
                F.struct(lines[pos]["hash"].alias("hash"), (-pos).alias("back"))
                for pos in positions
            )
            word_counts = [F.get(lines, pos)["words"] for pos in positions]
            return F.when(
                _meets_window_threshold(word_counts, min_run, min_words),
                -F.array_min(F.array(*sort_keys))["back"],
            )

        def find_window_minima(_: Column, start: Column) -> Column:
            return F.array(
                *(find_rightmost_min(start, length) for length in range(1, min_run + 1))
            )

        def with_context(pos: Column) -> Column:
            context = [
                F.get(lines, pos + shift) for shift in range(1 - min_run, min_run)
            ]
            return F.struct(
                lines[pos]["hash"].alias("fingerprint"),
                F.array(*(line["hash"] for line in context)).alias("hashes"),
                F.array(*(line["number"] for line in context)).alias("numbers"),
                F.array(*(line["words"] for line in context)).alias("words"),
            )

        min_positions = F.array_compact(
            F.flatten(F.transform(lines, find_window_minima))
        )
        return F.transform(F.array_distinct(min_positions), with_context)

    lines = _extract_nonblank_lines(min_words)
    return docs.select(
        *key_columns(), let(lines, select_fingerprints).alias("selected")
    ).select(*DOC_KEY, F.inline_outer("selected"))


def _meets_window_threshold(
    word_counts: list[Column], min_run: int, min_words: int
) -> Column:
    """Check whether a run has ``min_run`` lines or at least ``min_words`` words. Null if any line is missing."""
    return sum(word_counts) >= (0 if len(word_counts) == min_run else min_words)


def _find_duplicate_runs(
    fingerprints: DataFrame, min_run: int, min_words: int
) -> DataFrame:
    """Return the document key and ``cut`` span (first and last line) of each window with an earlier occurrence."""

    def build_run(left: int, right: int) -> Column:
        word_counts = [F.col("words")[pos] for pos in range(left, right + 1)]
        return F.struct(
            F.slice("hashes", left + 1, len(word_counts)).alias("run"),
            F.col("numbers")[left].alias("first"),
            F.col("numbers")[right].alias("last"),
            _meets_window_threshold(word_counts, min_run, min_words).alias("is_window"),
        )

    candidate_runs = [
        build_run(left, right)
        for left in range(min_run)
        for right in range(min_run - 1, left + min_run)
    ]
    recurring = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matched = join_derived(fingerprints, recurring, ["fingerprint"])
    runs = matched.select(*DOC_KEY, "fingerprint", F.inline(F.array(*candidate_runs)))
    runs = runs.filter("is_window AND array_min(run) = fingerprint")
    position = F.struct(*DOC_KEY, "first")
    occurrences = join_derived(
        runs, runs.groupBy("run").agg(F.min(position).alias("earliest")), ["run"]
    )
    return occurrences.filter(position > F.col("earliest")).select(
        *DOC_KEY, F.struct("first", "last").alias("cut")
    )


def _find_short_runs(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return one row per boilerplate candidate too short to be a window, with its ``run`` hash and ``cut`` span."""

    def select_candidates(lines: Column) -> Column:
        def build_candidate(start: Column, length: int) -> Column:
            run = [F.get(lines, start + shift) for shift in range(length)]
            word_counts = [line["words"] for line in run]
            is_candidate = (
                sum(word_counts) >= BOILERPLATE_WORDS
            ) & ~_meets_window_threshold(word_counts, min_run, min_words)
            if length > 1:
                # Skip runs where every line has enough words, since those lines are counted individually.
                is_candidate &= F.least(*word_counts) < BOILERPLATE_WORDS
            span = F.struct(
                run[0]["number"].alias("first"), run[-1]["number"].alias("last")
            )
            return F.when(
                is_candidate,
                F.struct(
                    F.xxhash64(*(line["hash"] for line in run)).alias("run"),
                    span.alias("cut"),
                ),
            )

        def build_candidates_at(_: Column, start: Column) -> Column:
            return F.array(
                *(
                    build_candidate(start, length)
                    for length in range(1, max(min_run, 2))
                )
            )

        return F.array_compact(F.flatten(F.transform(lines, build_candidates_at)))

    selected = let(_extract_nonblank_lines(min_words), select_candidates).alias(
        "selected"
    )
    return (
        docs.select(*key_columns(), selected)
        .select(*DOC_KEY, F.inline_outer("selected"))
        .filter("run IS NOT NULL")
    )


def _find_duplicate_boilerplate(short_runs: DataFrame, min_docs: int) -> DataFrame:
    """Return the document key and ``cut`` of all but the first copy of each run in at least ``min_docs`` documents."""
    recurring = (
        short_runs.groupBy("run")
        .count()
        .filter(F.col("count") >= min_docs)
        .drop("count")
    )
    runs = join_derived(short_runs, recurring.hint("shuffle_hash"), ["run"])
    position = F.struct(*DOC_KEY, "cut")
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count_distinct(*DOC_KEY).alias("holders")
    )
    occurrences = join_derived(
        runs, run_stats.filter(F.col("holders") >= min_docs), ["run"]
    )
    return occurrences.filter(position > F.col("earliest")).select(*DOC_KEY, "cut")


def _build_removal_mask(spans: Column) -> Column:
    """Build a per-line removal mask up to the last removed line. Spans must be sorted, but may overlap or nest."""

    def build_mask(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = F.greatest(span["first"], max_ends[i])
            n_retained = start - max_ends[i]
            n_removed = max_ends[i + 1] - start
            return F.concat(
                F.array_repeat(F.lit(False), n_retained),
                F.array_repeat(F.lit(True), n_removed),
            )

        return F.flatten(F.transform(spans, build_segment))

    ends = F.transform(spans, lambda span: span["last"] + 1)
    return let(prefix_scan(F.array_prepend(ends, 0), F.greatest), build_mask)
