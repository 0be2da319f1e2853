from pathlib import Path
from types import SimpleNamespace

import pytest

from coverstar import small
from coverstar.errors import CoverstarError
from coverstar.scratch import materialize, scratch_root, scratch_scope
from coverstar.session import run_in_parallel


def folder_of(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    assert folder_of(materialize(spark.range(3))).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    unscoped_folder = folder_of(materialize(spark.range(3)))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_folders = run_in_parallel(
            spark, *[lambda: folder_of(materialize(spark.range(3)))] * 2
        )
        assert all(folder.exists() for folder in scoped_folders)
        raise ZeroDivisionError
    assert unscoped_folder.exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(CoverstarError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_parallel_step_failure_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_collect_small_raises_above_row_limit_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 3)
    assert len(small.collect_small(spark.range(3), "numbers")) == 3
    with pytest.raises(CoverstarError, match="more than 3 numbers"):
        small.collect_small(spark.range(4), "numbers")
