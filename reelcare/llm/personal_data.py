"""PII patterns, and Spark SQL expressions for finding and replacing text spans.

A span has ``start`` (inclusive) and ``end`` (exclusive) offsets in code points. The patterns are written to avoid
regex backtracking and recursion on long words and long numbers.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcare.llm.expressions import let, prefix_scan


class PiiDetector(NamedTuple):
    """Detector for one PII type: a cheap prefilter (``hint``) found in every match, a ``pattern`` and a validator."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    """Strip everything except ASCII digits from a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0)

    return let(extract_digits(value), passes_luhn)


PII_DETECTORS = {
    "email": PiiDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    "ip": PiiDetector(
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    "card": PiiDetector("[0-9][ -]?[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiDetector(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
}


def find_pii_spans(text: Column) -> Column:
    """Return the valid PII matches as ``start``, ``end``, ``kind`` and ``value``, ordered by kind and then start.

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. Returns null
    if the text contains no digit or at sign.
    """

    def detect_spans(kind: str, detector: PiiDetector) -> Column:
        valid_spans = F.filter(
            find_spans(text, detector.pattern),
            lambda span: detector.is_valid(span["value"]),
        )
        labelled_spans = F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(kind))
        )
        return F.when(text.rlike(detector.hint), labelled_spans).otherwise(F.array())

    return F.when(
        text.rlike("[0-9@]"),
        F.concat(
            *(detect_spans(kind, detector) for kind, detector in PII_DETECTORS.items())
        ),
    )


def find_spans(text: Column, pattern: str) -> Column:
    """Return all matches of a pattern as ``start``, ``end`` and ``value``."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text. ``replacement`` receives the span and the length not covered by earlier spans.

    The text is sliced in a fixed-width encoding so that seeking to an offset needs no scan from the start.
    """

    def apply_replacements(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32"
            )

        def render_segment(span: Column, i: Column) -> Column:
            uncovered_length = span["end"] - F.greatest(span["start"], max_ends[i])
            substitute = F.when(
                uncovered_length > 0, replacement(span, uncovered_length)
            ).otherwise("")
            return F.concat(slice_text(max_ends[i], span["start"]), substitute)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(
            F.encode(text, "UTF-32"),
            lambda utf32_text: let(
                max_ends,
                lambda ends: apply_replacements(utf32_text, sorted_spans, ends),
            ),
        )

    return let(F.sort_array(spans), replace_sorted_spans)
