"""Registry of streaming jobs by name, each with its input source and result reader."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.raw import raw_and_rejected
from tillhouse.runtime.batches import StreamChain
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.cycles import maintain_raw_layer
from tillhouse.streaming.feeds import delivery_stream, fact_stream
from tillhouse.streaming.first_deliveries import accept_new_transactions, accepted_sales
from tillhouse.streaming.monitor import monitor_quality, quality_figures
from tillhouse.streaming.performance import (
    live_sales_performance,
    maintain_sales_performance,
)
from tillhouse.streaming.profiles import (
    live_customer_profiles,
    maintain_customer_profiles,
)
from tillhouse.streaming.restatement import discount_figures, maintain_discount_figures


@dataclass(frozen=True)
class StreamingJob:
    maintain: Callable[[Warehouse, DataFrame, str | None], StreamingQuery | StreamChain]
    figures: Callable[[Warehouse], DataFrame]
    feed: Callable[[SparkSession, str], DataFrame] = delivery_stream

    def start(
        self, warehouse: Warehouse, input_dir: str, every: str | None = None
    ) -> StreamingQuery | StreamChain:
        """Run the job on the Parquet files that arrive in ``input_dir``."""
        return self.maintain(warehouse, self.feed(warehouse.spark, input_dir), every)


STREAMING_JOBS = {
    "raw_layer": StreamingJob(maintain_raw_layer, raw_and_rejected),
    "new_transactions": StreamingJob(accept_new_transactions, accepted_sales),
    "sales_performance": StreamingJob(
        maintain_sales_performance, live_sales_performance
    ),
    "discounts": StreamingJob(maintain_discount_figures, discount_figures),
    "quality": StreamingJob(monitor_quality, quality_figures),
    "customer_profiles": StreamingJob(
        maintain_customer_profiles, live_customer_profiles, fact_stream
    ),
}
