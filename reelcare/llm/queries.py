"""Queries that run each operator on a full table in a data directory and return easily comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm import (
    conversations,
    decontamination,
    jaccard,
    language_id,
    line_dedup,
    mixing,
    personal_data,
    pitman_yor,
    sanitisation,
    sharding,
    substring_dedup,
    top_k,
    warc,
    whitening,
)
from reelcare.llm.blocks import to_utf8_bytes
from reelcare.llm.tables import read_corpus_table
from reelcare.plans.scratch import new_scratch_path


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity >= 0.8)."""
    return jaccard.find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of the PII offsets, and all spans replaced by sanitisation."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitisation.sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.PII_DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.PII_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 90% of the documents."""
    return pitman_yor.score_documents(
        read_corpus_table(spark, data_dir), training=_fold_id(10) != 0
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark items in each document, allowing up to 20% of an item's words to differ."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark
    )
    n_items = F.size("matches").cast("bigint")
    return contamination.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def cover_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th embedding, with vectors quantised in steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise(F.col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def pfair_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all documents into a training stream, weighting each source by its size to the power 0.7."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir).select("doc_id", "source")
    )


def winnowed_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boilerplate and repeated runs of three lines or fifty words, keeping the first occurrence."""
    return line_dedup.remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a hash of the remainder."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", _fold_id(4).eqNullSafe(2).alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).drop("text", "lang")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read them back and index the pages."""
    archive_dir = output or new_scratch_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def minimax_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` names the balancing metric. Changing the shard count moves every boundary, so ``grown_shard`` is null.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(to_utf8_bytes())
    )
    return sharding.shard_documents(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, messages_only: bool = False
) -> DataFrame:
    """Return all original and inserted messages with the minimum-cost edits that make conversation roles alternate.

    With ``messages_only``, deleted messages are dropped and the remaining turns are renumbered.
    """
    edits = conversations.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return conversations.get_repaired_messages(edits) if messages_only else edits


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int | None = None,
    save_model: str | None = None,
    use_model: str | None = None,
) -> DataFrame:
    """Return every embedding with its leading principal components, scaled to unit variance.

    ``save_model`` is a new directory to save the transform to. ``use_model`` loads a saved one instead of fitting.
    """
    if use_model and components is not None:
        raise ValueError("a saved model has its own number of components")
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    if use_model:
        model = whitening.load_whitening(spark, use_model)
    else:
        model = whitening.fit_whitening(embeddings, components=components)
    if save_model:
        whitening.save_whitening(spark, model, save_model)
    return whitening.whiten(embeddings, model)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
