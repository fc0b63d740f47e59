"""Tests for the quality classifier. Low-quality texts are generated by corrupting synthetic prose."""

from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_docs_df,
    make_sentence,
    read_rows,
    to_string_array,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows
from tripmart.llm import byte_cnn
from tripmart.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tripmart.llm.queries import document_quality

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_low_quality_text(seed):
    words = make_sentence(seed).split()
    return " ".join(
        [words[0]] * 60 if seed % 2 else [f"{word.upper()}!!" for word in words]
    )


def labelled(start, stop):
    return [
        (
            n,
            make_low_quality_text(n) if n % 3 == 0 else make_sentence(n),
            int(n % 3 > 0),
        )
        for n in range(start, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = table(spark, labelled(0, 150), "doc_id BIGINT, text STRING, quality INT")
    return fit_quality_model(train_df, train_df, max_rows=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_cnn.Weights(
        *(layer.astype(float) for layer in byte_cnn.init_weights(rng))
    )
    chunks = rng.integers(97, 101, (8, byte_cnn.CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1] * 2)
    _, gradients = byte_cnn.loss_and_gradients(weights, chunks, labels)
    for name, gradient in gradients._asdict().items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed_weights = [
            weights._replace(**{name: getattr(weights, name) + delta})
            for delta in (step, -step)
        ]
        loss_plus, loss_minus = (
            byte_cnn.loss_and_gradients(w, chunks, labels)[0] for w in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 120, 121])
def test_chunks_overlap_and_cover_entire_text(length):
    text = "".join(map(chr, range(length)))
    chunks, (count,) = byte_cnn.chunk_texts(to_string_array(text))
    assert count == len(chunks) >= 1
    for offset in range(length):
        window = text[offset : offset + byte_cnn.FILTER_BYTES].encode()
        assert any(window in chunk.tobytes() for chunk in chunks)


def test_classifies_unseen_texts_and_scores_entire_text(model):
    _, texts, labels = zip(*labelled(1000, 1300))
    assert (
        (model.scores(to_string_array(*texts)).to_numpy() >= 0.7) == labels
    ).mean() >= 0.98
    mixed_texts = to_string_array(
        make_sentence(1) + make_low_quality_text(2) * 30,
        make_low_quality_text(2) + make_sentence(1, 3000),
    )
    clean_prefix_score, noisy_prefix_score = model.scores(mixed_texts).to_pylist()
    assert clean_prefix_score < 0.7 <= noisy_prefix_score


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(document_quality(spark, sample_dir))
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, is_held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    for label in (0, 1):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    def compute_scores(rows, flip_held_out):
        documents = [(doc_id, text, "xx", "made up", 0) for doc_id, text, _ in rows]
        labels = [
            (
                doc_id,
                label ^ (flip_held_out and crc32(str(doc_id).encode()) % 4 == 2),
                0,
            )
            for doc_id, _, label in rows
        ]
        data_dir = tmp_path_factory.mktemp("labelled")
        return document_quality(
            spark, write_corpus(data_dir, documents=documents, labels=labels)
        )

    assert_same_rows(
        compute_scores(labelled(0, 60), False),
        compute_scores(labelled(0, 60)[::-1], True),
    )


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, make_low_quality_text(4)),
        (3, make_low_quality_text(4)),
        (None, make_sentence(5, 400_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "predicted")
    scored_df = score_quality(docs_df, model)
    scores = [score for (score,) in collect_rows(scored_df.select("score"))]
    assert 0 <= scores[0] == scores[1] <= 1 and scores[2] == scores[3] < 0.7 < scores[4]
    assert_extra_columns_preserved(scored_df)
    assert "Exchange" not in get_query_plan(scored_df)
    filtered_df = drop_low_quality(docs_df, model, threshold=scores[4])
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.filter("doc_id IS NULL").count() == 1
    )


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1.0),
        ([(0, 0), (0, 0), (1, None), (None, 1), (99, 1), (2, 7)], 0.0),
        ([(0, 1), (1, 0), (1, 1)], 1.0),
    ],
)
def test_score_is_constant_with_fewer_than_two_valid_classes(spark, labels, score):
    docs_df = create_docs_df(spark, [make_sentence(0), make_low_quality_text(1), None])
    model = fit_quality_model(
        with_conflicting_columns(docs_df, "label"), table(spark, labels, LABELS_SCHEMA)
    )
    assert model.scores(to_string_array("any", "")).to_pylist() == [score, score]
