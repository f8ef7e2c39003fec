"""Test streaming Viterbi segmentation against SentencePiece, brute force and a round trip."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import collect_sorted_rows, collect_column_values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ENGLISH,
    GERMAN,
    documents,
    create_docs_df,
    generate_random_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tests.samples import create_df_from_tuples
from tillhouse.llm.queries import PIECE_MODEL
from tillhouse.llm.sentence_pieces import UNKNOWN_TEXT, decode_pieces, encode_pieces
from tillhouse.llm.viterbi import INSIDE, Segmenter, _BestPathBuffer

# Synthetic unigram model.
SCORES = {
    "a": -3.0,
    "b": -3.5,
    "c": -4.0,
    "ab": -4.25,
    "bc": -3.0,
    "abc": -7.5,
    "caab": -5.0,
}
SEGMENTER = Segmenter(SCORES, by_merging=False)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def best_score(text: str) -> float:
    prefixes = [piece for piece in SCORES if text.startswith(piece)]
    return max(
        (SCORES[prefix] + best_score(text[len(prefix) :]) for prefix in prefixes),
        default=0,
    )


def split(*texts: str) -> list[str]:
    code_points = np.array([*map(ord, "".join(texts))], int)
    piece_ids = SEGMENTER.split(code_points, np.cumsum([0, *map(len, texts)]))
    return [["?", *SCORES][piece_id] for piece_id in piece_ids if piece_id != INSIDE]


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.text("abc", max_size=18), max_size=4))
def test_segmentation_maximizes_score(texts):
    pieces = split(*texts)
    assert "".join(pieces) == "".join(texts)
    assert sum(map(SCORES.get, pieces)) == sum(map(best_score, texts))


def test_path_buffer_size_is_bounded_for_long_text(monkeypatch):
    buffer_sizes = set()
    original_record = _BestPathBuffer.record

    def record_spy(path_buffer, *args):
        buffer_sizes.add(len(path_buffer.scores))
        original_record(path_buffer, *args)

    monkeypatch.setattr(_BestPathBuffer, "record", record_spy)
    assert split("abc?caab" * 500) == ["a", "bc", "?", "caab"] * 500
    assert max(buffer_sizes) <= 3 * SEGMENTER.longest


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng = Random(3)
    random_texts = ["".join(rng.choices(" ehtinga.=\né東", k=60)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        ENGLISH,
        GERMAN,
        generate_random_text(1, 2000) * 250,
        *random_texts,
    ]
    encoded_df = encode_pieces(
        add_conflicting_columns(documents(spark, texts), "ids"), PIECE_MODEL
    )
    decoded_df = decode_pieces(encoded_df, PIECE_MODEL)
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "text") == [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_handles_duplicate_rows_null_doc_ids_and_empty_input(spark, library):
    encoded_df = encode_pieces(
        create_docs_df(spark, [(1, "a"), (1, "a"), (None, "a")]), PIECE_MODEL
    )
    assert collect_column_values(encoded_df, "ids") == [library.encode("a")] * 3
    assert decode_pieces(
        encode_pieces(documents(spark, []), PIECE_MODEL), PIECE_MODEL
    ).isEmpty()


def test_invalid_token_ids_decode_to_placeholders(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_arrays = [
        None,
        [],
        [library.bos_id(), *word_ids, library.eos_id()],
        [*word_ids, lead_byte_id],
    ]
    id_arrays.append([*word_ids, None, -1, 10**6])
    encoded_df = create_df_from_tuples(
        spark, "n int, ids array<int>", enumerate(id_arrays)
    )
    decoded_df = decode_pieces(encoded_df, PIECE_MODEL)
    expected = ["", "", "word", "word�", "word" + 3 * UNKNOWN_TEXT]
    assert collect_sorted_rows(decoded_df, "n", "text") == list(enumerate(expected))
