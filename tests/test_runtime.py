"""Tests for shared scratch storage, broadcast size checks and error propagation in parallel steps."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import materialize, scratch_scope, get_scratch_root
from tillhouse.runtime.session import fits_broadcast


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/x"}))
        == "hdfs:/x"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session(master, {}))


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_in_parallel(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("2k", False), ("-1", False)]
)
def test_fits_broadcast_respects_auto_broadcast_threshold(spark, tmp_path, limit, fits):
    session = spark.newSession()
    path = str(tmp_path / "50% off")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    session.range(1000, numPartitions=8).write.parquet(path)
    assert fits_broadcast(session.read.parquet(path)) == fits
    assert not fits_broadcast(session.range(10**12))


def test_run_in_parallel_propagates_error_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
