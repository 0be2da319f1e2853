import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.sources.store import TableStore
from tests.helpers import make_df, collect_sorted_rows, collect_values


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with store.release() as release:
        release.replace("numbers", spark.range(1, 3, 1, 1))
    return store


def test_changes_become_visible_atomically_on_publish(spark, store):
    original_df = store.read("numbers")
    with store.release() as release:
        release.append("numbers", spark.range(3, 4))
        release.replace("others", spark.range(1))
        assert collect_values(release.read("numbers"), "id") == [1, 2, 3]
        assert collect_values(store.read("numbers"), "id") == [1, 2]
        assert store.snapshot().table_names == ["numbers"]
    assert collect_values(store.read("numbers"), "id") == [1, 2, 3]
    assert store.snapshot().table_names == ["numbers", "others"]
    assert collect_values(original_df, "id") == [1, 2]


def test_failed_release_rolls_back_and_leaves_no_files(spark, store, tmp_path):
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.release() as release:
        release.replace("numbers", spark.range(9))
        release.notes["progress"] = 1
        raise ZeroDivisionError
    assert collect_values(store.read("numbers"), "id") == [1, 2]
    assert store.snapshot().notes == {}
    assert set(tmp_path.rglob("*")) == files_before


def test_concurrent_release_fails_if_another_publishes_first(spark, store):
    with pytest.raises(FileExistsError), store.release() as stale_release:
        with store.release() as concurrent_release:
            concurrent_release.replace("numbers", spark.range(7, 8))
        stale_release.replace("numbers", spark.range(8, 9))
    assert collect_values(store.read("numbers"), "id") == [7]


def test_append_resolves_columns_by_name_and_fails_on_missing_columns(spark, store):
    with store.release() as release:
        release.create({"people": "age_group string, sex string"})
        release.append(
            "people",
            make_df(
                spark, [("male", 1, "adult")], "sex string, extra int, age_group string"
            ),
        )
        with pytest.raises(AnalysisException):
            release.append("people", make_df(spark, [("male",)], "sex string"))
    assert collect_sorted_rows(store.read("people")) == [("adult", "male")]


def test_append_split_routes_each_row_to_exactly_one_table(spark, store):
    with store.release() as release:
        release.append_split(
            make_df(spark, [(5,), (None,)], "id bigint"),
            F.col("id") > 0,
            "numbers",
            "others",
        )
        release.append_split(spark.range(6, 7), F.col("id") > 0, "numbers", "others")
    assert collect_values(store.read("numbers"), "id") == [1, 2, 5, 6]
    assert collect_values(store.read("others"), "id") == [None]


def test_store_can_be_moved_and_queried_with_sql(spark, store, tmp_path):
    TableStore(
        spark, str((tmp_path / "store").rename(tmp_path / "moved"))
    ).register_views()
    assert spark.catalog.tableExists("numbers")
    assert collect_sorted_rows(spark.sql("SELECT sum(id) FROM numbers")) == [(3,)]


def test_compaction_preserves_rows_and_skips_older_folders(spark, store):
    for start in (3, 4):
        with store.release() as release:
            release.append("numbers", spark.range(start, start + 1))
    oldest_folder = store.snapshot().folders("numbers")[0]
    with store.release() as release:
        release.merge_folders("numbers", since=1)
    retained_folder, _ = store.snapshot().folders("numbers")
    assert retained_folder == oldest_folder
    assert collect_values(store.read("numbers"), "id") == [1, 2, 3, 4]


def test_old_snapshots_stay_readable_and_unused_folders_respects_retention(
    spark, store
):
    with store.release() as release:
        release.clear("numbers")
        release.append_split(spark.range(2), F.col("id") > 5, "numbers", "others")
    store.begin().append("numbers", spark.range(1))
    assert collect_values(store.snapshot(1).read("numbers"), "id") == [1, 2]
    assert store.unused_folders(keep_releases=1) == store.snapshot(1).folders("numbers")
    assert store.unused_folders(keep_releases=2) == []


def test_reading_unknown_table_raises(store):
    with pytest.raises(SourceError, match="no table absent"):
        store.read("absent")
