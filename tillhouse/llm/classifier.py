"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buffers import flatten_bytes
from tillhouse.llm.byte_network import CHUNK, ByteNetwork, split_into_chunks, fit
from tillhouse.llm.tasks import Batches, map_texts


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4096,
    max_chunks: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the documents whose ``label_col`` in ``labels`` is 0 or 1, joined on ``doc_id``.

    Training runs in the calling process on a bounded sample: the ``max_examples`` labelled
    documents with the smallest id hashes, with at most ``max_chunks`` evenly spaced chunks from
    each. With the defaults, the sample is at most 32 MB.

    Rows with a null id or any other label are ignored. Duplicate ids are merged, using the mean
    label and the first text in byte order. With no labelled rows, every score is 0.5.
    """
    targets = (
        labels.filter(F.col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    target_by_id = dict(targets.collect())

    def sample_chunks(batches: Batches) -> Batches:
        for batch in batches:
            chunks, chunk_counts = split_into_chunks(*flatten_bytes(batch["text"]))
            sampled_chunks = [
                doc[
                    np.linspace(0, len(doc) - 1, min(len(doc), max_chunks)).astype(int)
                ].tobytes()
                for doc in np.split(chunks, np.cumsum(chunk_counts)[:-1])
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "chunks": sampled_chunks})

    sample_ids = pa.array(target_by_id, pa.int64())
    sample_ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": sample_ids}))
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sample = sorted(
        map_texts(texts, sample_chunks, "doc_id long, chunks binary").collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK) for row in sample
    ]
    return fit(
        examples, np.array([target_by_id[row.doc_id] for row in sample]), steps, seed
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its full text.

    Null text is scored as an empty string. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input produces empty output. No shuffle is required.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = network.probabilities(
                *split_into_chunks(*flatten_bytes(batch["text"]))
            )
            # Round off floating-point noise that depends on a text's position in its batch.
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores.round(10)}
            )

    return map_texts(docs, score_batches, "doc_id long, score double")
