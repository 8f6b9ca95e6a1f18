"""Build a training stream from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output and the data directory. All stages return empty output for
empty input, process texts of any length without truncation, and pass extra columns through.

Line deduplication can hide matches from later stages: a near-duplicate retains only the lines that differ, and a
quoted benchmark item may lose some of its lines. Near-duplicate removal and decontamination therefore check each
input document twice, using both its current text and the original text stored under its id in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm import decontamination, jaccard, language_id, line_dedup, mixing
from reelcare.llm.tables import read_corpus_table
from reelcare.plans.scratch import materialize, release

ARROW_BATCH_BYTES = 6_000_000


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one language, using a model trained on the rows with a ``lang`` label.

    Null texts and texts with no letters are dropped. If no row is labeled, all other documents are kept. The filter
    depends only on the text, so duplicate rows get the same result and ids may be null.
    """
    _limit_arrow_batch_size(spark)
    return language_id.filter_by_predicted_language(
        docs, language_id.fit_language_model(docs)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, drop documents emptied as a result, and recompute ``n_chars``.

    Documents are ordered by id, nulls last. Null and blank texts are kept, and duplicate rows get the same result.
    """
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 80% over five-word shingles of their current or original text.
    Null and blank texts never match and are kept. Null ids sort last, and duplicate rows are reduced to one.
    """
    groups = jaccard.find_near_duplicate_groups(read_corpus_table(spark, sf_dir)).join(
        docs, "doc_id", "left_semi"
    )
    canonical_ids = groups.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    duplicate_ids = materialize(
        groups.select("doc_id").join(canonical_ids, "doc_id", "left_anti")
    )
    return _exclude_doc_ids(jaccard.drop_near_duplicates(docs), duplicate_ids)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item with up to 20% of its words changed.

    Null and blank texts are kept, and null and blank items never match. Duplicate rows get the same result.
    """
    _limit_arrow_batch_size(spark)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    raw_matches = decontamination.find_contamination(
        read_corpus_table(spark, sf_dir), benchmark
    )
    contaminated_ids = materialize(
        raw_matches.filter("size(matches) > 0").select("doc_id")
    )
    return _exclude_doc_ids(
        decontamination.drop_contaminated(docs, benchmark), contaminated_ids
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document occurrence a stream ``position``, upsampling small sources to meet their weights.

    Every row gets a unique position regardless of its text or id, and null is treated as a regular source.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since several copies of each text batch are held off-heap.

    The setting is not restored because stages are evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def _exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
