"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelcare.llm import substring_dedup
from reelcare.llm.substring_dedup import remove_repeated_substrings
from reelcare.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import without_repeats
from tests.support import assert_same_rows


def make_corpus():
    passage = generate_text(60, 1)
    letters = "".join(random.Random(2).choices("abcdefgh", k=1000))
    texts = [
        f"{generate_text(i, 100 + i)} {passage} {generate_text(40, 200 + i)}"
        for i in range(12)
    ]
    texts += [apply_random_edits(generate_text(300, 3), i, i) for i in range(6)] + [
        generate_text(80, 4)
    ] * 9
    texts += [
        f"<{letters[:200]}>",
        f"[{letters[:200]}]",
        f"<{letters[200:399]}>",
        f"[{letters[200:399]}]",
    ]
    texts += [
        letters[400:500],
        letters[500:600],
        letters[400:600],
        f"{letters[600:900]}|{letters[600:900]}",
    ]
    texts += ["z" * 200, "y" * 201, "é😀" * 700, "ab" * 130 + "!"]
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None)
@given(
    st.one_of(
        st.binary(min_size=1), st.text("\0ab", min_size=1, max_size=300).map(str.encode)
    )
)
@example(generate_text(1500, 1, vocabulary=400).encode() * 2)
@example(bytes(random.Random(1).choices(range(8), k=3000)) * 2)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, dtype=np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    plcp = permuted_lcp(data, order)
    for prev_start, start in list(zip([len(text), *order], order))[
        :: len(text) // 300 + 1
    ]:
        assert plcp[start] == len(
            os.path.commonprefix([text[prev_start:], text[start:]])
        )


def test_substring_dedup_matches_reference():
    assert_same_rows(
        remove_repeated_substrings(documents(make_corpus())),
        without_repeats(make_corpus(), 200),
    )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("length", [1, 11, 200])
def test_sharding_and_skewed_anchors_do_not_affect_result(monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "CROWD", 5)
    monkeypatch.setattr(substring_dedup, "VARIANTS", 3)
    monkeypatch.setattr(substring_dedup, "HOME_BYTES", 300)
    assert_same_rows(
        remove_repeated_substrings(documents(make_corpus()), length),
        without_repeats(make_corpus(), length),
    )


def test_deduplicates_frequent_passage_with_bounded_suffix_arrays(monkeypatch):
    def bounded_suffix_array(data):
        assert len(data) < 100_000
        return suffix_array(data)

    monkeypatch.setattr(substring_dedup, "suffix_array", bounded_suffix_array)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(substring_dedup, "VARIANTS", 100)
    passages = [generate_text(80, 1), "", ""] * 900
    rows = [
        (
            doc_id,
            f"{generate_text(15, 10 + doc_id)} {passage} {generate_text(15, 5_000 + doc_id)}",
        )
        for doc_id, passage in enumerate(passages)
    ]
    assert_same_rows(
        remove_repeated_substrings(documents(rows)), without_repeats(rows, 200)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_handles_empty_input(rows):
    assert_same_rows(
        remove_repeated_substrings(documents(rows)), without_repeats(rows, 200)
    )
