import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    assert_extra_columns_preserved,
    make_sentence,
    read_rows,
    to_string_array,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows
from tripmart.llm.double_array import build_trie
from tripmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
    log_scores,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture
def proto():
    return ModelProto.FromString(
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    )


def save_and_reload_model(proto, model_dir):
    (model_dir / "changed.model").write_bytes(proto.SerializeToString())
    return load_piece_model(str(model_dir / "changed.model"))


@given(st.sets(st.text("ab\0é", min_size=1, max_size=4)), st.text("ab\0é", max_size=12))
def test_trie_finds_all_occurrences_of_every_key(keys, text):
    key_to_id = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode() + b"\xff"
    actual = build_trie(key_to_id).matches(np.frombuffer(data, np.uint8))
    assert {
        (length, *match) for length, *matches in actual for match in zip(*matches)
    } == {
        (len(key), offset, key_id)
        for key, key_id in key_to_id.items()
        for offset in range(len(data))
        if data.startswith(key, offset)
    }


def test_segmentation_scores_match_sentencepiece_library(
    proto, model, sample_dir, tmp_path
):
    for piece, score in zip(proto.pieces, log_scores(proto)):
        piece.score = score
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    documents = read_rows(sample_dir, "documents", "text")[:200]
    texts = [line for (text,) in documents for line in text.split("\n")]
    texts += [
        "",
        " ",
        "  two   spaces ",
        "tab\tand\nfeed",
        "\U0001f9ff 東京 naïve",
        "x" * 300,
    ]
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        texts
    )
    actual = model.encode(to_string_array(*texts)).to_pylist()
    assert (
        actual
        == save_and_reload_model(proto, tmp_path)
        .encode(to_string_array(*texts))
        .to_pylist()
    )
    # SentencePiece sums scores in float32, so it may break ties between segmentations differently.
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.95
    )
    for actual_ids, expected_ids in zip(actual, expected):
        assert (
            0
            <= round(
                model.scores[actual_ids].sum() - model.scores[expected_ids].sum(), 6
            )
            < 0.01
        )


@given(st.lists(st.text() | st.text(" a\n▁<s>"), min_size=1, max_size=4))
def test_encode_decode_round_trip_is_lossless(model, texts):
    decoded = model.decode(model.encode(to_string_array(*texts))).to_pylist()
    assert decoded == [text.encode() for text in texts]


def test_prefers_highest_total_score_over_longest_match_and_allows_cross_word_pieces(
    proto, tmp_path
):
    del proto.pieces[259:]
    scores = {"a": -5, "b": -5, "c": -5, "▁": -5, "ab": -4, "bc": -1, "c▁a": -2}
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.add_dummy_prefix = False
    encoded = (
        save_and_reload_model(proto, tmp_path)
        .encode(to_string_array("abc", "c a", "é"))
        .to_pylist()
    )
    pieces = [[proto.pieces[piece_id].piece for piece_id in ids] for ids in encoded]
    assert pieces == [["a", "bc"], ["c▁a"], ["<0xC3>", "<0xA9>"]]


def test_rejects_model_without_byte_fallback(proto, tmp_path):
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        save_and_reload_model(proto, tmp_path)


def test_edge_case_rows_round_trip_without_shuffle(spark, model):
    long_text = make_sentence(0, 400_000) + "ab" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, " Hello ▁ world"),
        (3, " Hello ▁ world"),
        (None, long_text),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(table(spark, rows), "piece_ids", "n_pieces"), model
    )
    decoded_df = decode_pieces(encoded_df.drop("text"), model)
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "text", "round_trip", "n_pieces > 0"),
        [(doc_id, text or "", True, bool(text)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(encoded_df)
    assert "Exchange" not in get_query_plan(encoded_df)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    (hello_ids,) = model.encode(to_string_array("Hello")).to_pylist()
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [0, -1, None, 10**10],
        [int(model.byte_ids[0xC3])],
    ]
    decoded_df = decode_pieces(
        table(spark, list(zip(id_lists)), "piece_ids ARRAY<BIGINT>"), model
    )
    assert collect_rows(decoded_df.select("text")) == list(
        zip(["", "", "Hello", "�" * 4, "�"])
    )
