"""Per-document token counts, for budgeting and for finding texts that exceed a context limit."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.encoders import Vocabulary, library_encoder
from tillhouse.llm.tasks import Batches, map_texts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match the tokenizer library that loads ``tokenizer_path``, with no special tokens added.
    Tasks process batches of similar byte size, split texts at safe boundaries and return only
    lengths. Does not shuffle.

    Null or empty texts have zero bytes and tokens, and long texts are not truncated. Each input
    row produces one output row, including duplicates and null ids, so empty input gives empty
    output. Other columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": library_encoder(vocabulary).lengths(batch["text"]),
                }
            )

    counts = map_texts(
        docs, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
