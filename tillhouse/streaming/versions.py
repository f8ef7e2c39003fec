"""Map-side deduplication of corrected sales: drop superseded versions before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def newest_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per transaction in each Arrow batch to reduce skew from hot keys."""
    sort_keys = [
        (name, "ascending") for name in ("transaction_id", "cycle_no", "delivery_id")
    ]
    for batch in batches:
        sorted_batch = batch.sort_by(sort_keys)
        yield sorted_batch.take(
            pc.subtract(pc.run_end_encode(sorted_batch["transaction_id"]).run_ends, 1)
        )
