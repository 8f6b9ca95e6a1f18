"""Test the queries on sample tables against SQL and reference implementations under simulated executor loss."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcare import cli
from reelcare.catalog import load_equivalent_sql
from reelcare.llm import queries
from reelcare.llm.conversations import audit_repairs
from tests.faults import losing_executors
from tests.llm import plain
from tests.llm.plain_repair import reference_audit
from tests.support import (
    assert_same_rows,
    load_rows,
    run_sql,
    sample_dir,
    collect_tuples,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in load_rows(data_dir, "documents")]


@pytest.fixture(autouse=True)
def unreliable_cluster(spark):
    with losing_executors(spark):
        yield


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "job", [queries.jaccard_join, queries.cover_tree_search, queries.warc_round_trip]
)
def test_query_matches_equivalent_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(load_equivalent_sql(job), data_dir))


def test_pii_counts_and_digests_match_reference(spark, data_dir, rows):
    result = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(queries.pii_sanitisation(spark, data_dir))
    }
    for doc_id, text in rows:
        expected_spans, (*counts, digest, spans) = (
            plain.reference_pii_spans(text),
            result[doc_id],
        )
        serialised = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in plain.REFERENCE_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and spans.startswith(serialised)


def test_language_model_unigram_scores_match_reference(spark, data_dir, rows):
    scores_df = queries.pitman_yor_scores(spark, data_dir).withColumn(
        "base_score", F.round("base_score", 5)
    )
    assert_same_rows(
        scores_df.drop("score", "perplexity"),
        plain.compute_unigram_scores(rows, lambda doc_id: assign_fold(doc_id, 10)),
    )


def test_substring_dedup_matches_reference(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in plain.without_repeats(
            rows, 200
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)


def test_line_dedup_matches_reference(spark, data_dir, rows):
    deduplicated_df = queries.winnowed_line_dedup(spark, data_dir).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert_same_rows(deduplicated_df, plain.deduplicate_line_runs(rows, 3))


def test_flags_documents_containing_benchmark_items(spark, data_dir, rows):
    items = [item["text"].upper() for item in load_rows(data_dir, "benchmark")]
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in rows
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_language_identification_accuracy_on_held_out_fold(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_rows(sample_dir("sf0.01"), "documents")
    }
    held_out_df = queries.language_identification(spark, sample_dir("sf0.01")).filter(
        "held_out"
    )
    predictions = dict(collect_tuples(held_out_df, "doc_id", "lang_pred"))
    assert set(predictions) == {
        doc_id for doc_id in labels if assign_fold(doc_id, 4) == 2
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in predictions.items()
    ) >= 0.98 * len(predictions)


def test_shard_sizes_differ_by_at_most_largest_group_size(spark, data_dir, rows):
    sharded = queries.minimax_shards(spark, data_dir).toArrow()
    texts = dict(rows)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(sharded.select(["doc_id", "size", "text_crc32"]), expected)
    shard_sizes, group_sizes = Counter(), Counter()
    for doc_id, size, shard in collect_tuples(sharded, "doc_id", "size", "shard"):
        shard_sizes[shard] += size
        group_sizes[texts[doc_id], shard] += size
    assert set(shard_sizes) == set(range(40)) and len(group_sizes) == len(
        set(texts.values())
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_conversation_repair_audit_matches_reference(spark, data_dir):
    conversations = defaultdict(list)
    for row in load_rows(data_dir, "conversations"):
        conversations[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    audits = audit_repairs(queries.repaired_conversations(spark, data_dir))
    assert_same_rows(
        audits,
        [
            (conv_id, *reference_audit(messages))
            for conv_id, messages in conversations.items()
        ],
    )


def test_whitened_embeddings_have_identity_covariance(spark, data_dir):
    whitened = (
        queries.whitened_embeddings(spark, data_dir, components=16)
        .toArrow()["whitened"]
        .to_pylist()
    )
    assert np.cov(np.transpose(whitened), bias=True) == pytest.approx(
        np.eye(16), abs=1e-12
    )


def test_cli_saves_mix_containing_all_documents(spark, data_dir, rows, output):
    assert (
        cli.main(
            ["pfair_mix", data_dir, "--save-to", output], modules=[queries.__name__]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output).filter("epoch = 0").select("doc_id"),
        [row[:1] for row in rows],
    )
