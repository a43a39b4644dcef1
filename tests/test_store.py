"""Steps that run side by side, and the tables that they write."""

from __future__ import annotations

import threading

from risklens.plans.store import remembered, side_by_side, written


def test_steps_run_at_the_same_time_and_share_what_they_need(spark):
    """Each step waits inside its build until the other gets there too; both need one table, which is built once."""
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    meeting, built = threading.Barrier(2, timeout=60), []

    def shared():
        built.append(1)
        return spark.range(3)

    def step(name):
        def build():
            meeting.wait()
            return written(spark, "side-by-side-shared", (), shared).count()

        return remembered(spark, "side-by-side", (name,), build)

    assert side_by_side(spark, lambda: step("first"), lambda: step("second")) == [3, 3]
    assert built == [1]
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == limit
