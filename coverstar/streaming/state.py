"""State that streaming jobs persist between micro-batches.

Rows may arrive arbitrarily late, so this state cannot be expired by a watermark. Keys are also skewed: one
policy or redelivered claim can be a third of a batch, and Spark's per-key stateful operators would send all
those rows to one task. Instead, each batch is pre-aggregated and then combined with state stored in
Parquet tables, partitioned by batch and by policy bucket or month to allow partition pruning.
The store only tracks which batches were committed with the job's output,
so orphaned files from failed attempts are never read.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.small import collect_small, create_small_df
from coverstar.sources.store import Release, Snapshot, parse_release_number

MIN_BUCKETS = 16

_BATCH, _PARTITION = "batch", "partition"


@dataclass(frozen=True)
class StateTable:
    """A state table with a DDL `schema`, stored under `name/batch=.../partition=...` in a table store."""

    name: str
    schema: str

    def create(self, release: Release) -> None:
        """Create an empty table if it does not exist."""
        if self.name in release.table_names:
            raise SourceError(
                f"{self.name} is not partitioned by batch; replay its history into a new store"
            )
        release.batches.setdefault(self.name, [])

    def partitions_of(self, snapshot: Snapshot, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in `df`."""
        return {
            value
            for (value,) in collect_small(
                df.select(self._partition(snapshot)).distinct(), "partitions"
            )
        }

    def read(
        self, snapshot: Snapshot, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to `partitions`."""
        if self.name not in snapshot.batches:
            raise SourceError(
                f"there is no state in {snapshot.location(self.name)} that is partitioned by batch"
            )
        return self._current(
            self._scan(snapshot, snapshot.batches[self.name], partitions)
        ).drop(_BATCH, _PARTITION)

    def write(self, release: Release, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema by column name, write it as a new batch and return the stored rows."""
        dtypes = create_small_df(release.spark, [], self.schema).dtypes
        conformed = df.select(*(F.col(name).cast(dtype) for name, dtype in dtypes))
        folder = release.new_batch(self.name)
        partitioned = conformed.withColumn(_PARTITION, self._partition(release)).hint(
            "rebalance", _PARTITION
        )
        partitioned.write.parquet(str(folder), partitionBy=_PARTITION)
        return self._scan(release, [folder.name]).drop(_BATCH, _PARTITION)

    def merge_batches(self, release: Release, since: int = 0) -> None:
        """Compact the batches written after release `since` into one to reduce file listing overhead."""
        recent_batches = [
            batch
            for batch in release.batches[self.name]
            if parse_release_number(batch) > since
        ]
        if len(recent_batches) > 1:
            self.write(release, self._current(self._scan(release, recent_batches)))
            release.batches[self.name] = [
                batch
                for batch in release.batches[self.name]
                if batch not in recent_batches
            ]

    def _scan(
        self,
        snapshot: Snapshot,
        batches: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = f"{self.schema}, {_BATCH} string, {_PARTITION} bigint"
        root = snapshot.location(self.name)
        if not batches:
            return create_small_df(snapshot.spark, [], schema)
        reader = snapshot.spark.read.schema(schema).option("basePath", str(root))
        df = reader.parquet(*(f"{root}/{batch}" for batch in batches))
        return (
            df
            if partitions is None
            else df.filter(F.col(_PARTITION).isin(list(partitions)))
        )

    def _partition(self, snapshot: Snapshot) -> Column:
        raise NotImplementedError

    def _current(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class MonthlyLog(StateTable):
    """An append-only state table, partitioned by the month of the column named by `day`."""

    day: str

    def _partition(self, snapshot: Snapshot) -> Column:
        return F.year(self.day) * 100 + F.month(self.day)


class PolicyBuckets(StateTable):
    """A state table hash-partitioned by policy, with one bucket per core at creation (at least `MIN_BUCKETS`).

    Each batch rewrites whole buckets, so a bucket's current rows come from the latest batch that contains it.
    """

    def create(self, release: Release) -> None:
        super().create(release)
        cores = release.spark.sparkContext.defaultParallelism
        release.notes.setdefault(f"{self.name}.buckets", max(MIN_BUCKETS, cores))

    def _partition(self, snapshot: Snapshot) -> Column:
        return F.pmod(
            F.xxhash64(F.col("policy_id").cast("bigint")),
            F.lit(snapshot.notes[f"{self.name}.buckets"]),
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_batches = df.groupBy(_PARTITION).agg(F.max(_BATCH).alias(_BATCH))
        version = F.concat_ws("/", _BATCH, _PARTITION)
        return df.filter(
            version.isin(
                [
                    value
                    for (value,) in collect_small(
                        latest_batches.select(version), "buckets"
                    )
                ]
            )
        )


def filter_unseen_claims(batch: DataFrame, seen_claims: DataFrame) -> DataFrame:
    """Deduplicate `batch` by claim number and drop claims already in `seen_claims`.

    A redelivered claim keeps its original `received_at`, so Parquet statistics can be used to skip
    files that predate the batch's earliest `received_at`.
    """
    recent_claims = seen_claims.filter(
        F.col("received_at") >= batch.agg(F.min("received_at")).scalar()
    )
    return batch.dropDuplicates(["claim_no"]).join(
        recent_claims.select("claim_no"), "claim_no", "left_anti"
    )


def record_new_claims(
    batch: DataFrame, release: Release, dedup_table: str
) -> DataFrame:
    """Append previously unseen claims to `dedup_table` and return them."""
    return release.append(
        dedup_table, filter_unseen_claims(batch, release.read(dedup_table))
    )
