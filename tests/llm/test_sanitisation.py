"""Test sanitisation against reference regexes and hand-computed disclosure scores. All PII is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelcare.llm.sanitisation import sanitise
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_rows
from tests.llm.plain import reference_pii_spans
from tests.support import assert_same_rows, counting_rows, collect_tuples


def make_texts_unique(rows):
    """Yield rows with trailing spaces appended to duplicate texts so each counts as a distinct document."""
    occurrences = Counter()
    for doc_id, text in rows:
        yield doc_id, text + " " * occurrences[text]
        occurrences[text] += 1


def reference_term_spans(texts, alpha, min_support):
    """Yield the term spans to mask, scoring every (email, cue) pair in each text by pointwise mutual information."""
    spans_by_text = {}
    inverted_index = defaultdict(set)
    proximity = defaultdict(float)
    for text in texts:
        tokens = [(match[0], *match.span()) for match in re.finditer(r"\S+", text)]
        spans_by_text[text] = [
            [token for token in tokens if ("@" in token[0]) == is_email]
            for is_email in (True, False)
        ]
        for email, *_ in spans_by_text[text][0]:
            inverted_index[email].add(text)
        for term, start, end in spans_by_text[text][1]:
            for cue in (term, term[:3] + "*"):
                inverted_index[cue].add(text)
    for text, (entities, terms) in spans_by_text.items():
        for (entity, entity_start, entity_end), (term, start, end) in (
            (e, t) for e in entities for t in terms
        ):
            for key in (
                (frozenset(inverted_index[entity]), cue)
                for cue in (term, term[:3] + "*")
            ):
                proximity[key] = max(
                    proximity[key], 1 - max(entity_start - end, start - entity_end) / 80
                )

    def discloses(cue, entity):
        joint_count = len(inverted_index[cue] & inverted_index[entity])
        information = math.log(len(spans_by_text) / len(inverted_index[entity]))
        support = (
            joint_count - 1 + 2 * proximity[frozenset(inverted_index[entity]), cue]
        )
        weighted_count = joint_count * (
            min(1, support / (min_support - 1)) if min_support > 1 else 1
        )
        return (
            weighted_count > 0
            and information + math.log(weighted_count / len(inverted_index[cue]))
            >= information / alpha
        )

    for text, (entities, terms) in spans_by_text.items():
        for term, start, end in terms:
            term_discloses, prefix_discloses = (
                any(discloses(cue, e[0]) for e in entities)
                for cue in (term, term[:3] + "*")
            )
            if term_discloses:
                yield text, start, end, (
                    "[REDACTED]" if prefix_discloses else term[:3] + "*"
                )


@pytest.mark.parametrize("alpha, min_support", [(1.2, 3), (1.1, 1)])
def test_term_spans_match_reference_regardless_of_duplicates(alpha, min_support):
    rng, texts = random.Random(3), []
    for _ in range(300):
        person_ids = [
            int(120 * rng.random() ** 2) for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        tokens = [f"{int(3_000 * rng.random() ** 3):04}w" for _ in range(40)]
        tokens += [f"p{person_id}@x.example" for person_id in person_ids] + [
            f"{person_id:03}name" for person_id in person_ids[:2]
        ]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    docs_df = documents(enumerate(texts + texts[::4])).selectExpr(
        "text", "text AS given"
    )
    spans_df = (
        sanitise(docs_df, alpha, min_support)
        .selectExpr("given", "inline(spans)")
        .filter("kind = 'term'")
        .distinct()
    )
    expected = list(reference_term_spans(texts, alpha, min_support))
    assert len(expected) > 100
    assert_same_rows(spans_df.drop("kind"), expected)


def test_shuffled_rows_scale_linearly_with_contact_list_size(spark):
    def count_shuffled_rows(num_entries):
        entries = [f"name{i} p{i}@x.example" for i in range(num_entries)]
        with counting_rows(spark) as row_counts:
            result_df = sanitise(documents(enumerate(["\n".join(entries), *entries])))
            assert (
                result_df.filter("doc_id = 0").selectExpr("size(spans)").first()[0]
                == 2 * num_entries
            )
        return row_counts["shuffled"]

    assert count_shuffled_rows(1_000) < 2.2 * count_shuffled_rows(500)


def test_entity_spans_match_reference_patterns():
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        "+",
        " ",
        "é😀",
        "1.2.3.4",
        "256",
        "000",
        "+1 (555) 010-9999",
        "7",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "x"]
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(300)
    ] + make_edge_case_rows()
    result = collect_tuples(
        sanitise(documents(rows, DOCS_SCHEMA, "spans"), min_support=1_000),
        "doc_id",
        "spans",
    )
    actual = [
        (doc_id, [(span["kind"], span["start"], span["end"]) for span in spans])
        for doc_id, spans in result
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_pii_spans(text)) for doc_id, text in rows), key=repr
    )


def test_masks_entities_and_preserves_other_text():
    expected_by_input = {
        "\ufeff😀 ann@mail.example\ufeff, 10.0.0.1!": "\ufeff😀 [EMAIL]\ufeff, [IP]!",
        "call +10.20.30.40 now": "call [PHONE] now",
        "4111111111111111": "[CARD]",
    }
    pii_rows = [(None, text) for text in expected_by_input]
    clean_rows = [(1, "call me now"), *make_edge_case_rows()]
    result_df = sanitise(documents(pii_rows + clean_rows)).select("doc_id", "text")
    assert_same_rows(
        result_df, [(None, text) for text in expected_by_input.values()] + clean_rows
    )


def test_generalises_or_redacts_disclosing_terms():
    """The email is in 3 of 100 documents. ``harbour`` is in 9, disclosing log(100/9) / log(100/3) = 69% of its information."""
    rows = [
        (doc_id, "The Zyxwell harbour dentist: ann@mail.example") for doc_id in range(3)
    ]
    rows += [
        (3, "unique 192.0.2.1"),
        *((doc_id, "the harbour") for doc_id in range(4, 10)),
    ]
    rows += [(doc_id, "the dense hardwood") for doc_id in range(10, 100)]
    rows = list(make_texts_unique(rows))
    lenient = {
        row["doc_id"]: row for row in sanitise(documents(rows)).toArrow().to_pylist()
    }
    assert (lenient[0]["text"], lenient[3]["text"]) == (
        "The [REDACTED] harbour den*: [EMAIL]",
        "[REDACTED] [IP]",
    )
    spans = [(span["kind"], span["start"], span["end"]) for span in lenient[0]["spans"]]
    assert spans == [("email", 29, 45), ("term", 4, 11), ("term", 20, 27)]
    strict = dict(
        collect_tuples(sanitise(documents(rows), alpha=1.5), "doc_id", "text")
    )
    assert (strict[0], strict[4]) == (
        "The [REDACTED] har* den*: [EMAIL]",
        "the harbour",
    )


def test_protects_entities_with_low_document_frequency():
    """``Vexmoor`` is far from the IP address, so its two documents count as one: log(5034/4) / log(5034/2) = 91.1%."""
    # The names, addresses and numbers in this test are synthetic.
    filler = "and so on " * 20
    expected_by_input = {
        f"quaint {filler}ask Zyxwell: z@mail.example": f"quaint {filler}ask [REDACTED]: [EMAIL]",
        "Qorvath desk@mail.example +1 555 010 9999": "[REDACTED] [EMAIL] [PHONE]",
        f"Vexmoor {filler}192.0.2.7": f"[REDACTED] {filler}[IP]",
        f"192.0.2.7 {filler}odd Vexmoor": f"[IP] {filler}odd [REDACTED]",
    }
    rows = list(
        enumerate(
            [
                *expected_by_input,
                *["ask desk@mail.example and so on"] * 30,
                *["ask and so on"] * 5_000,
            ]
        )
    )
    result_df = (
        sanitise(documents(make_texts_unique(rows)))
        .filter("doc_id < 4")
        .select("doc_id", "text")
    )
    assert_same_rows(result_df, list(enumerate(expected_by_input.values())))


def test_handles_very_long_words_numbers_and_lists():
    emails = " ".join(f"u{i}@x.example" for i in range(5_000))
    rows = [
        (1, "a" * 300_000 + " @"),
        (2, "1" * 300_000 + ".1"),
        (3, "a@" + "b." * 100_000 + "c"),
        (4, emails),
    ]
    result_df = sanitise(documents(rows)).selectExpr(
        "doc_id", "size(spans)", "length(text)"
    )
    assert_same_rows(
        result_df,
        [(1, 0, 300_002), (2, 0, 300_002), (3, 1, 7), (4, 5_000, 8 * 5_000 - 1)],
    )


def test_handles_empty_input():
    assert sanitise(documents([])).isEmpty()
