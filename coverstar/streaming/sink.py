"""An idempotent `foreachBatch` sink that applies each micro-batch to a table store exactly once."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverstar.scratch import scratch_scope
from coverstar.sources.store import Release, TableStore
from coverstar.streaming.state import StateTable

# Tiered compaction: merge new folders after this many releases, then merge this many compacted folders, and so on.
MERGE_EVERY = 50

BatchProcessor = Callable[[DataFrame, Release], object]


def create_store_writer(
    stream: DataFrame,
    store: TableStore,
    name: str,
    schemas: Mapping[str, str],
    process_batch: BatchProcessor,
    state_tables: Sequence[StateTable] = (),
) -> DataStreamWriter:
    """Create missing tables in `schemas` and `state_tables`, and return a writer that runs `process_batch` per micro-batch.

    The batch ID is committed together with the batch's changes. If the process stops before Spark marks
    the batch complete, Spark retries it on restart and the writer skips it as already committed.
    The checkpoint lives in the store; set a different location to feed the same tables from a new source.
    """
    snapshot = store.snapshot()
    if not set(schemas) <= set(snapshot.table_names) or any(
        table.name not in snapshot.batches for table in state_tables
    ):
        with store.release() as release:
            release.create(schemas)
            for table in state_tables:
                table.create(release)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs start at zero for each checkpoint, so track progress by the checkpoint's query ID.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"{name}.{query_id}.last_batch"
        if batch_id <= store.snapshot().notes.get(progress_key, -1):
            # Stateful operators upstream commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.release() as release:
            process_batch(batch, release)
            _compact_small_folders(release, schemas, state_tables)
            release.notes[progress_key] = batch_id

    checkpoint = store.path / "_streams" / name
    return stream.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(apply_batch_once)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the query, or resume it from its checkpoint, and stop once all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _compact_small_folders(
    release: Release, tables: Iterable[str], state_tables: Iterable[StateTable]
) -> None:
    """Run tiered compaction to keep folder count and write amplification logarithmic in the number of batches."""
    release_count = 1
    while release.next_number % (release_count * MERGE_EVERY) == 0:
        release_count *= MERGE_EVERY
    if release_count > 1:
        for name in tables:
            release.merge_folders(name, since=release.next_number - release_count)
        for table in state_tables:
            table.merge_batches(release, since=release.next_number - release_count)
