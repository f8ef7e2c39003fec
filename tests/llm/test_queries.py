"""Test the queries and pipeline on a small corpus. The texts and the credential are synthetic."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.comparison import collect_records, collect_sorted_rows
from tests.llm.samples import ENGLISH, GERMAN, documents, get_tokenizer_path
from tillhouse.llm import queries

FOOTER = "Released under the MIT License."
TEXT_WITH_SECRET = (
    "The note on the wall of the office said that password=madeup123 opens every door."
)
TEXTS = {
    1: f"{ENGLISH}\n{FOOTER}",
    2: ENGLISH.upper(),
    3: f"{ENGLISH}\n{FOOTER}",
    4: f"{ENGLISH} So they say in the villages nearby.",
    5: f"{GERMAN}\n{FOOTER[:-1]}!",
    6: TEXT_WITH_SECRET,
    7: None,
}
EXPECTED_TEXTS = {
    1: TEXTS[1],
    5: GERMAN,
    6: TEXT_WITH_SECRET.replace("password=madeup123", "[REDACTED]"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    columns = {
        "doc_id": list(TEXTS),
        "text": list(TEXTS.values()),
        "lang": ["en", "en", None, "en", "de", "en", None],
        "n_chars": [text and len(text) for text in TEXTS.values()],
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    return str(path)


def test_secret_findings_include_counts_spans_and_digest(spark, folder):
    span = f"assign:{TEXT_WITH_SECRET.index('password')}:{TEXT_WITH_SECRET.index(' opens')}"
    assert collect_sorted_rows(queries.secret_findings(spark, folder))[-2:] == [
        (6, 1, 0, 0, sha256(span.encode()).hexdigest(), span, 0),
        (7, 0, 0, 0, sha256().hexdigest(), "", 0),
    ]


def test_packed_pieces_include_token_id_checksum(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    assert collect_sorted_rows(
        queries.packed_pieces(spark, folder), "doc_id", "ids_crc32"
    ) == [
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text or "").ids, 1], "<u4")))
        for doc_id, text in TEXTS.items()
    ]


def test_quality_model_trains_without_held_out_labels(spark, sample_snapshot, tmp_path):
    labels = pq.read_table(f"{sample_snapshot}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    true_labels = dict(zip(labels.doc_id[held_out], labels.quality[held_out]))
    labels.loc[held_out, "quality"] = 1 - labels.quality[held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_snapshot}/documents.parquet")

    scored_rows = collect_records(queries.quality_scores(spark, sample_snapshot))
    assert collect_records(queries.quality_scores(spark, str(tmp_path))) == scored_rows
    test_rows = [row for row in scored_rows if row["doc_id"] in true_labels]
    assert all(row["held_out"] for row in test_rows)
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in test_rows])
        > 0.95
    )
