import time
from threading import Barrier

import pytest

from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize, scratch_scope
from tests.support import list_parquet_files


def test_steps_run_concurrently_and_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_parquet_files(checkpoint_dir)

    def run_step(num_rows):
        barrier.wait()
        return materialize(spark.range(num_rows), "step").count(), sc.getLocalProperty(
            "owner"
        )

    sc.setLocalProperty("owner", "caller")
    try:
        with scratch_scope():
            results = run_concurrently(
                spark, [lambda: run_step(2), lambda: run_step(1)]
            )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(2, "caller"), (1, "caller")]
    assert list_parquet_files(checkpoint_dir) == files_before


def test_waits_for_running_steps_before_raising(spark):
    completed_steps = []

    def run_slow_step():
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_step])
    assert completed_steps == ["slow"]
    assert run_concurrently(spark, []) == []
