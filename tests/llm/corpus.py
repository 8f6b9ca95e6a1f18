"""Synthetic texts and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "doc block size row shard lines cuts found lane rank id_order text_hash digest name draw".split()


def words(count: int, seed: int, vocabulary: int = 5_000) -> list[str]:
    """Generate ``count`` random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(count)]


def generate_text(count: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate a text of ``count`` random synthetic words."""
    return " ".join(words(count, seed, vocabulary))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        position = rng.randrange(len(tokens))
        new_token = f"e{seed}n{i}"
        tokens[position : position + 1] = rng.choice(
            [[new_token], [tokens[position], new_token], []]
        )
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows with null and blank texts, null and duplicate IDs, a duplicate row, non-ASCII and very long text."""
    duplicate_row = (first_id + 4, f"{generate_text(30, -1)}\nsecond line\nthird line")
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\v\f "),
        (first_id + 3, "Ünï\xa0CÖDE 𝒜😀 漢字かな \ufeff\x00 end"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(12, 90_001)),
        (None, generate_text(20, 90_002)),
        (None, None),
        (-(2**63), generate_text(7, 90_003)),
        (
            first_id + 5,
            "\n".join(generate_text(40, 91_000 + line_no) for line_no in range(400)),
        ),
    ]


def documents(
    rows: Iterable[tuple], schema: str = DOCS_SCHEMA, *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame, adding internal column names and ``extra_columns`` to expose collisions."""
    return (
        make_df(schema, rows)
        .repartition(3)
        .withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_columns], F.lit("extra"))
        )
    )
