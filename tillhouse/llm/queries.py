"""Queries that run each corpus operator on a directory's full tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.classifier import score_quality, train_classifier
from tillhouse.llm.licenses import find_licenses
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.near_dedup import near_duplicate_classes
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.neighbour_search import search_graph
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import assess_quality
from tillhouse.llm.secrets import DETECTORS, find_secrets
from tillhouse.llm.sentence_pieces import decode_pieces, encode_pieces
from tillhouse.llm.tables import read_documents, read_table
from tillhouse.llm.tasks import sanitize_text
from tillhouse.llm.token_counts import count_tokens

# File names relative to TOKENIZER_DIR.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license text or notice in the documents, with its span and coverage."""
    return find_licenses(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts, a digest of their spans, and all spans."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_documents(read_documents(spark, data_dir), BYTE_TOKENIZER).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), BYTE_TOKENIZER, limit=512)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    encoded = encode_pieces(read_documents(spark, data_dir), PIECE_MODEL)
    return decode_pieces(encoded, PIECE_MODEL, into="decoded").select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_ids"),
        (F.col("decoded") == sanitize_text()).alias("round_trip"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(vectors, results=20), vectors.filter("vec_id % 20 = 0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, language profile distances and ``kept`` flag."""
    return assess_quality(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(read_documents(spark, data_dir), shingle_words=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out 20% of the ids, and score every document."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir)
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines within an edit distance of two, or 5%, of an earlier line."""
    return dedup_lines(read_documents(spark, data_dir))
