"""Tests for running steps concurrently."""

from pathlib import Path
from threading import Barrier
from time import sleep

import pytest

from rootward.scale.parallel import run_concurrently
from rootward.scale.scratch import releasing_scratch, create_scratch_dir


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(1)) == [
        3,
        1,
    ]


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: completed.append(sleep(0.3)))
    assert completed


def test_step_inherits_caller_scratch_scope(spark):
    with releasing_scratch():
        (scratch_dir,) = run_concurrently(
            spark, lambda: Path(create_scratch_dir(spark).removeprefix("file:"))
        )
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
