import threading
from types import SimpleNamespace

import pytest

from matchform.runtime import (
    CHECKPOINT_DIR_KEY,
    is_broadcastable,
    materialize,
    run_concurrently,
    ensure_shared_dir,
)
from tests.support import SimulatedCrash


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_dir(cluster_session)


def test_is_broadcastable_respects_broadcast_threshold(spark):
    assert is_broadcastable(spark.range(10))
    assert not is_broadcastable(spark.range(10**9))


def test_run_concurrently_supports_per_thread_scheduler_pools(spark):
    barrier = threading.Barrier(3)

    def get_pool():
        barrier.wait(30)
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    assert sorted(run_concurrently(spark, [get_pool] * 6, 3, pools="fits")) == sorted(
        ["fits_0", "fits_1", "fits_2"] * 2
    )
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    def fail():
        raise SimulatedCrash

    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [spark.range(1).count, fail])
