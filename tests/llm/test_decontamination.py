"""Check pigeonhole matching against the full edit-distance matrix. All benchmark items are synthetic."""

import re
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from reelcare.llm import decontamination
from reelcare.llm.decontamination import (
    closest_match,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_match(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(20, 1 << 20), (0, 1 << 20), (35, 400)]
)
def test_finds_all_matches_within_max_edit_distance(
    monkeypatch, error_percent, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    items = [
        (item_id, generate_text(size, item_id, 40))
        for item_id, size in enumerate([5, 6, 10, 14, 25, 40, 70])
    ]
    edited_items = [
        apply_random_edits(text, n, n)
        for _, text in items
        for n in (0, 1, 2, 3, 5, 8)
        if n < len(text.split())
    ]
    rows = [
        (
            n,
            f"{generate_text(n % 9, 50 + n, 40)} {text} {generate_text(n % 4, 150 + n, 40)}",
        )
        for n, text in enumerate(edited_items)
    ]
    distances = (
        (
            doc_id,
            item_id,
            reference_substring_edit_distance(item_text.split(), doc_text.split())[0],
            len(item_text.split()),
        )
        for doc_id, doc_text in rows
        for item_id, item_text in items
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance, size in distances
        if distance <= size * error_percent // 100
    ]
    contaminated_df = find_contamination(
        documents(rows), make_df(ITEMS_SCHEMA, items), error_percent
    )
    assert_same_rows(
        contaminated_df.selectExpr("doc_id", "inline(matches)").drop("start", "end"),
        expected,
    )


@pytest.mark.parametrize("template_words", [7, 20])
def test_shared_template_does_not_trigger_verification_of_every_item(template_words):
    template = generate_text(template_words, 1)
    items = [
        f"{template} {generate_text(36 - template_words, 10 + i)}" for i in range(1_000)
    ]
    index = decontamination._PieceIndex(
        [Row(item_id=n, text=text.encode()) for n, text in enumerate(items)], 20, 5
    )
    texts = [
        f"{template} {generate_text(200, 5_000 + i)} {apply_random_edits(items[i], 7, i)}"
        for i in range(30)
    ]
    with patch.object(
        decontamination, "closest_match", wraps=closest_match
    ) as closest_match_spy:
        actual = [
            (text_index, match[0])
            for text_index, match in index.matches([text.encode() for text in texts])
        ]
    assert actual == [(i, i) for i in range(30)]
    assert closest_match_spy.call_count < (150 if template_words == 7 else 3_000)


def test_multi_block_benchmark_materializes_only_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 200)
    items_df = make_df(ITEMS_SCHEMA, [(n, generate_text(20, n)) for n in range(4)])
    rows = [(n, generate_text(30, n % 20)) for n in range(40)]
    with patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as materialize_spy:
        assert drop_contaminated(documents(rows), items_df).count() == 32
    assert (
        materialize_spy.call_count > 1
        and sum(call.args[0].count() for call in materialize_spy.call_args_list) == 8
    )


def test_matching_ignores_case_punctuation_and_whitespace():
    items = [(1, "Où est la clé de la grande porte?"), (2, "他明天要去北京开会")]
    texts = [
        "😀 Dit-il: “OÙ est\nla  CLÉ — de la petite porte !” Fin.",
        "听说他明天要去上京开会了",
    ]
    contaminated_rows = collect_tuples(
        find_contamination(documents(enumerate(texts)), make_df(ITEMS_SCHEMA, items)),
        "text",
        "matches",
    )
    matched_spans = {
        (m["item_id"], m["distance"], text[m["start"] : m["end"]])
        for text, matches in contaminated_rows
        for m in matches
    }
    assert matched_spans == {
        (1, 1, "OÙ est\nla  CLÉ — de la petite porte"),
        (2, 1, "他明天要去上京开会"),
    }


def test_handles_edge_case_items_and_documents():
    item = generate_text(20, 3)
    long_text = make_edge_case_rows()[-1][1]
    items_df = make_df(
        ITEMS_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, generate_text(20, 4)),
            (3, None),
            (4, ""),
            (5, "?!"),
            (6, "Yes"),
        ],
    )
    halves = re.fullmatch(r"((?:\S+ ){10})(.*)", item).groups()
    contaminated_rows = [
        (1, f"{long_text} {item}"),
        (None, generate_text(20, 4)),
        (3, "yes."),
        (3, "yes."),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (4, "yes and no"),
        (5, halves[0]),
        (6, halves[1]),
    ]
    docs_df = (
        documents(contaminated_rows + clean_rows, DOCS_SCHEMA, "matches")
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    matches_df = find_contamination(docs_df, items_df).selectExpr(
        "doc_id", "explode(matches.item_id)"
    )
    assert_same_rows(matches_df, [(1, 1), (None, None), (3, 6), (3, 6)])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs():
    assert drop_contaminated(
        documents(make_edge_case_rows()), make_df(ITEMS_SCHEMA, [])
    ).count() == len(make_edge_case_rows())
    assert find_contamination(
        documents([]), make_df(ITEMS_SCHEMA, [(1, generate_text(9, 1))])
    ).isEmpty()
