"""Test token counts against the tokenizer libraries' output for unsplit texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_random_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tillhouse.llm import encoders
from tillhouse.llm.buffers import split_ranges_by_size
from tillhouse.llm.encoders import Vocabulary, library_encoder
from tillhouse.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tillhouse.llm.token_counts import count_tokens

FRAGMENTS = [*" \n\t\r  　\x85ae1.'é東🙂", "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return library_encoder(Vocabulary.load(get_tokenizer_path(BYTE_TOKENIZER)))


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_splitting_at_safe_boundaries_preserves_token_ids(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for span_bytes in (1, encoders.SPAN_BYTES):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(encoders, "SPAN_BYTES", span_bytes)
            ids, offsets = encoder.ids(pa.array(texts))
            assert [
                ids[start:end].tolist() for start, end in pairwise(offsets)
            ] == expected
            assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_ids_match_library_for_unicode_and_long_whitespace_runs(
    tokenizer, encoder
):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    for text in (
        "".join(f"{char}'s\n\n{char}" for char in characters),
        " " * 1_500_000 + "x",
    ):
        (expected,) = tokenizer.encode_batch_fast([text])
        assert encoder.ids(pa.array([text]))[0].tolist() == expected.ids


def test_batches_are_balanced_by_bytes_and_end_after_oversized_item():
    sizes = np.array([4, 4, 4, 100, 0, 1, 9, 3])
    assert list(split_ranges_by_size(sizes, 8)) == [(0, 2), (2, 4), (4, 7), (7, 8)]
    assert list(split_ranges_by_size(sizes[:0], 8)) == []


def test_token_counts_match_library_on_edge_cases(spark, tokenizer):
    rows = [
        *enumerate((*EDGE_CASE_TEXTS, generate_random_text(0, 400_000))),
        (None, "no id"),
        (1, "again"),
    ] * 2
    counts_df = count_tokens(
        add_conflicting_columns(create_docs_df(spark, rows), "n_tokens"), BYTE_TOKENIZER
    )
    lengths = {
        text: len(tokenizer.encode(text or "")) for text in {text for _, text in rows}
    }
    expected = [
        (doc_id, len((text or "").encode()), lengths[text]) for doc_id, text in rows
    ]
    assert_rows_equal(counts_df, [(*row, row[2] > 512) for row in expected])
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), BYTE_TOKENIZER).isEmpty()


def test_other_tokenizers_encode_unsplit_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    piece_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = {
        PIECE_MODEL: piece_tokenizer.encode(texts),
        "word_bpe_49k.json": word_tokenizer.encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for name, encodings in expected.items():
        lengths = library_encoder(Vocabulary.load(name)).lengths(pa.array(texts))
        assert lengths.tolist() == list(map(len, encodings))
