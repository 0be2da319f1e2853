"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverstar.errors import CoverstarError
from coverstar.operators.ordered import SLICE_COLUMN, RangeSlices
from coverstar.scratch import scratch_folder, scratch_scope
from coverstar.session import run_in_parallel, unsorted_writes
from coverstar.sources.store import COMPRESSION, Snapshot, TableStore
from coverstar.streaming.sink import run_available_now

REPLAY_CHUNKS = 3


class ChunkedReplay:
    """A table range-partitioned on one column and delivered to a file stream source one chunk at a time."""

    def __init__(self, rows: DataFrame, order: str, count: int):
        self._folder = scratch_folder(rows.sparkSession)
        sliced = RangeSlices.of(rows, [order], count=count).assign(rows)
        sliced.write.parquet(
            f"{self._folder}/waiting", partitionBy=SLICE_COLUMN, compression=COMPRESSION
        )
        reader = rows.sparkSession.readStream.schema(rows.schema)
        self.stream = reader.parquet(f"{self._folder}/arrived/*")

    def deliver(self, chunk_index: int) -> None:
        """Move a chunk into the stream's input folder. Empty chunks have no files and are skipped."""
        chunk_path = self._folder / f"waiting/{SLICE_COLUMN}={chunk_index}"
        if chunk_path.exists():
            chunk_path.move_to(self._folder / f"arrived/{chunk_index}")


@scratch_scope()
def replay(
    job: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    order: str,
    store_dir: str | None = None,
    instalments: int = REPLAY_CHUNKS,
) -> Snapshot:
    """Replay `tables`, chunked by `order`, through `job(*streams, store)` into an empty store and return its snapshot.

    The query stops after each chunk and restarts from its checkpoint for the next. The replay uses
    a separate checkpoint, so the job can later go live on the same store with any source.
    """
    spark = tables[0].sparkSession
    store = TableStore.for_output(spark, store_dir)
    if store.last_release():
        raise CoverstarError(
            f"{store.path} is not empty, so a replay could count its rows twice"
        )
    with unsorted_writes(spark, instalments):
        feeds = run_in_parallel(
            spark, *(partial(ChunkedReplay, df, order, instalments) for df in tables)
        )
    writer = job(*(feed.stream for feed in feeds), store).option(
        "checkpointLocation", str(scratch_folder(spark))
    )
    for chunk_index in range(instalments):
        for feed in feeds:
            feed.deliver(chunk_index)
        run_available_now(writer)
    return store.snapshot()
