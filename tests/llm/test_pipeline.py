"""Pipeline tests on a synthetic corpus seeded with low-quality text, duplicates and a benchmark item."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_sentence,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows
from tripmart.llm.sentence_pieces import decode_pieces, load_piece_model
from tripmart.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tripmart.runtime.scratch import materialize

ITEM = make_sentence(1, 30)
FOOTER = make_sentence(2, 10)
CLEAN_DOCS = [(n, make_sentence(n, 150)) for n in range(10, 50)]
LOW_QUALITY_DOCS = [
    (n, make_sentence(n).upper().replace(" ", "!! ")) for n in range(50, 70)
]
INJECTED_DOCS = [
    (70, f"{make_sentence(70)}\n{FOOTER}"),
    (71, f"{FOOTER}\n{make_sentence(71)}"),
    (72, make_sentence(10, 150)),
    (73, f"{make_sentence(11, 150)} And more."),
    (74, f"{make_sentence(74)} {ITEM} {make_sentence(75)}"),
]
EXPECTED_DOCS = [*CLEAN_DOCS, INJECTED_DOCS[0], (71, make_sentence(71))]


def documents(rows):
    return [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 50), None) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    rows = documents(CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS)
    return write_corpus(tmp_path, documents=rows, labels=labels, benchmark=[(1, ITEM)])


def test_pipeline_output_decodes_to_clean_documents(spark, folder):
    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder), load_piece_model())
    assert_same_rows(decoded_df.select(*DOCUMENT_COLUMNS), documents(EXPECTED_DOCS))


def test_each_stage_removes_expected_documents_with_edge_case_rows(spark, folder):
    edge_cases = [
        (80, make_sentence(80)),
        (80, make_sentence(80)),
        (None, make_sentence(81, 100_000)),
    ]
    blank_df = table(spark, documents([(90, None), (91, "")]), SCHEMAS["documents"])
    docs_df = table(
        spark,
        documents(CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + edge_cases),
        SCHEMAS["documents"],
    )
    expected_ids = [
        doc_id
        for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + edge_cases
    ]
    removed_ids_by_stage = [range(50, 70), [72], [73, 80], [74], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        input_df = with_conflicting_columns(
            docs_df.union(blank_df), "score", "n_dropped", "piece_ids"
        )
        result_df = materialize(stage(spark, input_df, folder), name)
        docs_df = result_df.filter("doc_id IS NULL OR doc_id < 90")
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert_same_rows(docs_df.select("doc_id"), list(zip(expected_ids)))
        assert (
            name == "quality_classifier" or result_df.count() == len(expected_ids) + 2
        )
        assert name == "sentence_pieces" or result_df.dtypes == blank_df.dtypes


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
