"""Load cycles: each cycle upserts its records, validates them and passes valid rows downstream.

Rejections are final and facts are immutable, so results depend on cycle boundaries. A numbered
cycle is therefore buffered until it is complete, regardless of micro-batch boundaries. When several
are complete, such as after downtime, they are loaded sequentially, which produces the same tables
as loading each on schedule.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import as_double, total
from tillhouse.plans.ingest import (
    CONSUMED_FILES,
    consume,
    inbox_progress,
    unconsumed,
    watch_inbox,
)
from tillhouse.plans.raw import purge, quarantine, upsert
from tillhouse.plans.star import load_star
from tillhouse.runtime.batches import run_micro_batches, get_stream_id
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.schemas import (
    DELIVERY_SCHEMA,
    DELIVERY_ORDER,
    RAW_SALES,
    REJECTED_SALES,
    SALE_KEY,
    TableSpec,
)
from tillhouse.sources.inbox import ARRIVAL_ORDER, PARSED_LINE_SCHEMA, Inbox
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CYCLE_INTERVAL = "10 minutes"

PENDING_LINES = TableSpec(
    "progress", "waiting_lines", PARSED_LINE_SCHEMA, ("file_path", "line_no")
)
PENDING_DELIVERIES = TableSpec(
    "intake", "waiting_deliveries", DELIVERY_SCHEMA, ("delivery_id",)
)


@dataclass(frozen=True)
class Cycle:
    """A cycle number (None for unnumbered input) and the idempotency label for its writes."""

    number: int | None
    label: str


CycleLoader = Callable[[Cycle, DataFrame], object]


def load_incrementally(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Load each complete cycle's files and documents through the raw layer into the star schema."""

    def load_cycle(cycle: Cycle, records: DataFrame) -> None:
        load_star(
            warehouse,
            _run_raw_cycle(warehouse, ARRIVAL_ORDER, cycle, records),
            cycle.number,
        )

    return _watch_cycles(warehouse, inbox, "cycles", load_cycle, every)


def drain_into_raw_layer(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Load all complete cycles into the raw layer only and return a single-row run summary.

    The summary reports the records loaded or skipped as unreadable in this run, the input remaining
    in the sources, and the resulting size of the raw and reject tables.
    """
    consumed_df = warehouse.read(CONSUMED_FILES)
    _watch_cycles(
        warehouse,
        inbox,
        "raw_cycles",
        partial(_run_raw_cycle, warehouse, ARRIVAL_ORDER),
    )
    new_files_df = warehouse.read(CONSUMED_FILES).join(
        consumed_df, "file_path", "left_anti"
    )
    file_count, document_count = inbox.holdings(warehouse.spark)
    raw_stats_df = warehouse.read(RAW_SALES).agg(
        F.count("*").alias("raw_rows"), total().alias("amount")
    )
    return materialize(
        raw_stats_df.select(
            new_files_df.agg(total("records_loaded")).scalar().alias("records_loaded"),
            new_files_df.agg(total("records_unreadable"))
            .scalar()
            .alias("records_set_aside"),
            file_count.alias("files_waiting"),
            document_count.alias("documents_waiting"),
            "raw_rows",
            warehouse.read(REJECTED_SALES)
            .agg(F.count("*"))
            .scalar()
            .alias("rejected_rows"),
            as_double("amount").alias("raw_amount"),
        )
    )


def maintain_raw_layer(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert, quarantine and purge a stream of parsed deliveries, one cycle at a time.

    A cycle is complete once a delivery from a later cycle arrives or ``close_cycles`` closes it.
    """
    pending_table = warehouse.table(PENDING_DELIVERIES)
    load_cycle = partial(_run_raw_cycle, warehouse, DELIVERY_ORDER)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if pending_table.last_label(ignoring="") == label:
            return
        # The latest cycle must be buffered anyway, so this serves as the batch's only copy.
        pending_table.append(batch_df.select(DELIVERY_SCHEMA.names), f"{label}.arrived")
        with scratch_scope(warehouse.spark):
            backlog = _Backlog(
                pending_table, pending_table.read(), pending_table.read().limit(0)
            )
            if backlog.ready(max_cycle := max(backlog.numbers, default=0) - 1):
                backlog.load_through(max_cycle, load_cycle, label)
            elif backlog.numbers:
                log.info("cycle %d waits for the rest of its input", max_cycle + 1)

    return run_micro_batches(
        deliveries, process_batch, warehouse.progress_folder("raw_layer"), every=every
    )


def close_cycles(warehouse: Warehouse, max_cycle: int) -> None:
    """Load pending deliveries through ``max_cycle``. ``maintain_raw_layer`` must be stopped."""
    pending_table = warehouse.table(PENDING_DELIVERIES)
    if pending_table.exists():
        label = f"{get_stream_id(pending_table.last_label(ignoring=''))}.{uuid4().hex}"
        with scratch_scope(warehouse.spark):
            backlog = _Backlog(
                pending_table, pending_table.read(), pending_table.read().limit(0)
            )
            backlog.load_through(
                max_cycle, partial(_run_raw_cycle, warehouse, DELIVERY_ORDER), label
            )


class _Backlog:
    """Rows buffered in ``pending_table`` by earlier micro-batches, plus the current batch."""

    def __init__(
        self, pending_table: Table, pending_df: DataFrame, batch_df: DataFrame
    ):
        self._waiting = pending_table
        self._batch = batch_df
        self.rows = pending_df.unionByName(batch_df)
        self._cycles = {
            number for (number,) in self.rows.select("cycle_no").distinct().collect()
        }
        self.numbers = sorted(self._cycles - {None})

    def ready(self, max_cycle: float) -> list[int | None]:
        """Return cycle numbers through ``max_cycle``, followed by None if any row is unnumbered."""
        return [
            *(number for number in self.numbers if number <= max_cycle),
            *self._cycles & {None},
        ]

    def load_through(
        self, max_cycle: float, load_cycle: CycleLoader, label: str
    ) -> None:
        """Load cycles through ``max_cycle``, then unnumbered rows, and buffer the rest."""
        if self._waiting.last_label(ignoring="") == label:
            return
        ready_cycles = self.ready(max_cycle)
        open_cycles = [number for number in self.numbers if number > max_cycle]
        if open_cycles:
            log.info(
                "cycles %d to %d wait for the rest of their input",
                open_cycles[0],
                open_cycles[-1],
            )
        if open_cycles and not ready_cycles:
            self._waiting.append(self._batch, label)
            return
        # Partition by cycle so that a large backlog is scanned once rather than once per cycle.
        df = materialize(self.rows, "cycle_no") if len(ready_cycles) > 1 else self.rows
        for number in ready_cycles:
            cycle = Cycle(number, f"{label}.{number}")
            load_cycle(cycle, df.filter(F.col("cycle_no").eqNullSafe(number)))
        if open_cycles or self._waiting.exists():
            self._waiting.replace(df.filter(F.col("cycle_no").isin(open_cycles)), label)


def _watch_cycles(
    warehouse: Warehouse,
    inbox: Inbox,
    job_name: str,
    load_records: CycleLoader,
    every: str | None = None,
) -> StreamingQuery:
    spark = warehouse.spark
    pending_table = Table(
        spark, f"{inbox_progress(warehouse, inbox, job_name)}-waiting", PENDING_LINES
    )

    def load_cycle(cycle: Cycle, lines_df: DataFrame) -> None:
        consume(warehouse, lines_df, partial(load_records, cycle))

    def process_batch(parsed_df: DataFrame, label: str) -> None:
        backlog = _Backlog(
            pending_table, unconsumed(warehouse, pending_table.read()), parsed_df
        )
        max_cycle = inbox.delivered_through(spark)
        if backlog.numbers and backlog.numbers[0] <= max_cycle:
            # A cycle may have been completed by files that arrived after this batch was planned.
            unread_files_df = unconsumed(warehouse, inbox.files(spark)).join(
                backlog.rows.select("file_path").distinct(), "file_path", "left_anti"
            )
            (first_unread_cycle,) = unread_files_df.agg(F.min("cycle_no")).first()
            max_cycle = min(
                max_cycle, inf if first_unread_cycle is None else first_unread_cycle - 1
            )
        backlog.load_through(max_cycle, load_cycle, label)

    return watch_inbox(warehouse, inbox, job_name, process_batch, every)


def _run_raw_cycle(
    warehouse: Warehouse, order: Sequence[str], cycle: Cycle, records: DataFrame
) -> DataFrame:
    """Apply one cycle to the raw layer and return the raw rows that newly passed validation.

    A stream processes cycles sequentially. If its previous cycle was the last writer to the raw
    table, only the upserted rows need validation; otherwise the full table does.
    """
    raw_table = warehouse.table(RAW_SALES)
    previous_writer = get_stream_id(raw_table.last_label(ignoring=cycle.label) or "")
    upserted_df = upsert(warehouse, records, order, cycle.label)
    unvalidated_df = (
        upserted_df
        if previous_writer == get_stream_id(cycle.label)
        else raw_table.read()
    )
    quarantine(warehouse, unvalidated_df, cycle.number)
    return unvalidated_df.join(
        purge(warehouse, unvalidated_df, cycle.label), list(SALE_KEY), "left_anti"
    )
