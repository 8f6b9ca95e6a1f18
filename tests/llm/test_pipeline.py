"""Check that each corpus pipeline stage removes the test records it targets and keeps the rest."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelcare.plans.scratch import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import arrow_table, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(30, 500)
FOOTER = "\n".join(generate_text(8, 600 + line) for line in range(3))


def write_data_dir(data_dir, rows, benchmark_item=BENCHMARK_ITEM):
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table("item_id bigint, text string", [(1, benchmark_item), (2, None)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = [(doc_id, generate_text(150, doc_id + 2)) for doc_id in range(40)]
    texts += [
        (40, f"{generate_text(50, 140)}\n{FOOTER}"),
        (41, f"{generate_text(50, 141)}\n{FOOTER}"),
        (42, FOOTER),
        (43, "1 2 3"),
    ]
    texts += [(44, apply_random_edits(texts[0][1], 1, 1)), (45, texts[1][1])]
    texts += [
        (
            46,
            f"{generate_text(80, 146)} {apply_random_edits(BENCHMARK_ITEM, 3, 1).upper()}",
        ),
        (47, generate_text(30, 147)),
        (48, generate_text(30, 147)),
    ]
    rows = [
        (doc_id, text, "xx", "web" if doc_id % 4 else "books", len(text))
        for doc_id, text in texts
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()]
    docs_df, data_dir, dropped_ids_by_stage = (
        documents(rows, DOCUMENTS_SCHEMA, "score", "matches", "n_removed"),
        write_data_dir(tmp_path, []),
        {},
    )
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        input_ids, docs_df = set(collect_tuples(docs_df, "doc_id")), materialize(
            stage(spark, docs_df, data_dir)
        )
        dropped_ids_by_stage[name] = {
            doc_id for (doc_id,) in input_ids - set(collect_tuples(docs_df, "doc_id"))
        }
        assert docs_df.columns[: len(input_columns)] == input_columns and (
            name == "source_mixing" or docs_df.columns == input_columns
        )
    assert dropped_ids_by_stage == {
        "language_id": {43, 9_000, 9_001, 9_002},
        "line_dedup": {42, 45},
        "jaccard_join": {44, 48},
        "decontamination": {46},
        "source_mixing": set(),
    }
    first_epoch_df = docs_df.filter("epoch = 0")
    assert collect_tuples(first_epoch_df.filter("doc_id = 41"), "text", "n_chars") == [
        (generate_text(50, 141), len(generate_text(50, 141)))
    ]
    assert first_epoch_df.filter("doc_id = 9004").count() == 2
    assert (
        docs_df.select("position").distinct().count()
        == docs_df.count()
        > first_epoch_df.count()
    )


def test_line_dedup_does_not_mask_near_duplicates_or_contamination(spark, tmp_path):
    paragraphs = [generate_text(70, 700 + i) for i in range(4)]
    first_line, *remaining_lines = (generate_text(12, 800 + i) for i in range(3))
    near_duplicate = [*paragraphs[:3], apply_random_edits(paragraphs[3], 2, 1)]
    texts = [
        "\n".join(paragraphs),
        "\n".join(near_duplicate),
        *(f"{first_line}\n{generate_text(60, i)}" for i in range(10)),
    ]
    texts.append("\n".join([generate_text(60, 900), first_line, *remaining_lines]))
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)]
    result_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, rows, "\n".join([first_line, *remaining_lines]))
    )
    assert sorted(collect_tuples(result_df.filter("epoch = 0"), "doc_id")) == [
        (0,),
        *zip(range(2, 12)),
    ]


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES[1:],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_later_stages_keep_null_and_blank_texts(spark, tmp_path, name, stage):
    rows = [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()]
    result_df = stage(
        spark, documents(rows, DOCUMENTS_SCHEMA), write_data_dir(tmp_path, rows)
    )
    assert set(collect_tuples(result_df, "doc_id", "text")) == set(
        make_edge_case_rows()
    ), name


@pytest.mark.parametrize(
    "rows", [[], [(1, "just one text", "xx", "web", 13)]], ids=["no rows", "one row"]
)
def test_handles_empty_and_single_row_corpora(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, rows))
    assert collect_tuples(result_df.filter("epoch = 0"), "doc_id") == [(1,)] * len(rows)
