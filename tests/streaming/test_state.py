import re

import pytest
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.sources.store import TableStore
from coverstar.streaming.state import PolicyBuckets
from tests.helpers import get_executed_plan, collect_values


class IdRangeTable(PolicyBuckets):
    def _partition(self, tables):
        return F.expr("id div 10")


ID_RANGE_TABLE = IdRangeTable("tens", "id bigint")


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with store.release() as release:
        ID_RANGE_TABLE.create(release)
        ID_RANGE_TABLE.write(release, spark.range(5, 25).union(spark.range(1)))
    return store


def test_partitions_are_read_overwritten_and_compacted_independently(spark, store):
    with store.release() as release:
        affected_partitions = ID_RANGE_TABLE.partitions_of(release, spark.range(11, 13))
        assert collect_values(
            ID_RANGE_TABLE.read(release, affected_partitions), "id"
        ) == list(range(10, 20))
        assert collect_values(
            ID_RANGE_TABLE.write(release, spark.range(11, 13)), "id"
        ) == [11, 12]
        assert collect_values(ID_RANGE_TABLE.write(release, spark.range(0)), "id") == []
    assert store.unused_folders() == []
    with store.release() as release:
        ID_RANGE_TABLE.merge_batches(release)
    assert collect_values(ID_RANGE_TABLE.read(store.snapshot()), "id") == [
        0,
        *range(5, 10),
        11,
        12,
        *range(20, 25),
    ]
    assert len(ID_RANGE_TABLE.read(store.snapshot()).inputFiles()) == 3
    assert len(store.unused_folders()) == 3


def test_read_uses_partition_pruning(store):
    assert re.search(
        r"PartitionFilters: \[[^]]*partition#\d+L = 1",
        get_executed_plan(ID_RANGE_TABLE.read(store.snapshot(), {1})),
    )


def test_unpublished_batch_is_ignored_after_retry(spark, store):
    ID_RANGE_TABLE.write(store.begin(), spark.range(13, 40))
    with store.release() as release:
        ID_RANGE_TABLE.write(release, spark.range(11, 13))
    assert collect_values(ID_RANGE_TABLE.read(store.snapshot(), {1, 2, 3}), "id") == [
        11,
        12,
        *range(20, 25),
    ]
    assert len(store.unused_folders()) == 1


def test_incompatible_state_layout_raises_instead_of_resetting(spark, tmp_path):
    release = TableStore(spark, str(tmp_path)).begin()
    release.create({"tens": "id bigint"})
    with pytest.raises(SourceError, match="replay"):
        ID_RANGE_TABLE.create(release)
