"""Run streaming queries as micro-batches, each with a label that is stable across replays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime.folders import Folder
from tillhouse.runtime.session import SETTINGS

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


class StreamChain:
    """Chained streaming queries, ordered upstream to downstream and managed as a single query."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def awaitTermination(self) -> None:
        """Block until any query terminates or fails, then stop the others."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()


def run_micro_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_label)`` for each micro-batch of ``stream``.

    Spark commits a batch to ``checkpoint_dir`` only after ``write_batch`` returns. After a crash
    it replays the same rows with the same label, which tables use as an idempotency key to skip
    completed writes.

    If ``every`` sets a trigger interval, such as ``"10 minutes"``, the query keeps running in the
    background. Otherwise, the call blocks until all available data has been written.
    """
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = sc.getLocalProperty("sql.streaming.queryId").replace("-", "")
        write_batch(batch_df, f"{stream_id}.{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    if not every:
        query.awaitTermination()
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    is_configured = spark.conf.get(_STATE_STORE_PROVIDER_CONF, None) is not None
    if not is_configured:
        spark.conf.set(_STATE_STORE_PROVIDER_CONF, SETTINGS[_STATE_STORE_PROVIDER_CONF])
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_STATE_STORE_PROVIDER_CONF)


def publish_batch_once(
    df: DataFrame, output_dir: str, batch_label: str, file_format: str = "parquet"
) -> None:
    """Publish a batch to ``output_dir`` for a downstream stream, unless it already exists.

    The batch is staged and then renamed so that readers don't see a partial write.
    """
    target = Folder(df.sparkSession, f"{output_dir}/{batch_label}")
    if not target.exists():
        staging_dir = f"{output_dir}/_{uuid4().hex}"
        df.write.format(file_format).save(staging_dir)
        Folder(df.sparkSession, staging_dir).move_to(target)


def get_stream_id(batch_label: str) -> str:
    """Extract the stream ID, the label prefix shared by all batches of a stream."""
    return batch_label.partition(".")[0]
