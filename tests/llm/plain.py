"""Naive in-memory reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations


def tokenise(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_shingles(text):
    tokens = tokenise(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def links(shingle_sets, threshold_pct=80):
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    return {
        (i, j)
        for i, j, shared, total in overlaps
        if shared and 100 * shared >= threshold_pct * (total - shared)
    }


def groups(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in links(shingle_sets):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = (
        [
            doc_id
            for (doc_id, _), label in zip(rows, labels)
            if label == component and doc_id is not None
        ]
        for component in labels
    )
    return [
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def compute_unigram_scores(rows, is_training):
    """Yield each document's ID, held-out flag, total/known/training token counts and score rounded to five decimals."""
    docs = [(doc_id, [*tokenise(text), "end"]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in docs:
        score = math.fsum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        yield doc_id, not is_training(doc_id), len(
            tokens
        ), in_vocab_count, total, round(score, 5)


def get_line_runs(text, max_lines):
    """Yield each run of up to ``max_lines`` non-blank lines, with the range of line numbers it spans."""
    lines = [line.strip(" \t\r\f\v") for line in (text or "").split("\n")]
    non_blank = [i for i, line in enumerate(lines) if line]
    for start in range(len(non_blank)):
        for end in range(start + 1, min(start + max_lines, len(non_blank)) + 1):
            yield tuple(lines[i] for i in non_blank[start:end]), range(
                non_blank[start], non_blank[end - 1] + 1
            )


def deduplicate_line_runs(rows, min_run, min_words=50, min_docs=10):
    seen, results = set(), {}
    doc_freq = Counter(
        run for _, text in set(rows) for run in dict(get_line_runs(text, min_run))
    )
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = text.split("\n") if text else [], set()
        for run, line_range in get_line_runs(text, min_run):
            word_counts = [len(line.encode().split()) for line in run]
            is_boilerplate = (
                doc_freq[run] >= min_docs
                and sum(word_counts) >= 3
                and (len(run) == 1 or min(word_counts) < 3)
            )
            if len(run) == min_run or sum(word_counts) >= min_words or is_boilerplate:
                removed.update(line_range if run in seen else ())
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(lines),
            len(removed),
        )
    return [results[row] for row in rows]


def without_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(value)))
    )
    return (
        16 <= len(digits(value)) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
