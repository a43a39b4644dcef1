"""Replaced inputs and forest samples of large tables."""

from math import comb

from pyspark.sql import functions as F

from risklens.operators.iforest import sample_for_trees
from risklens.plans.store import written


def test_replaced_input_is_read_again(spark, tmp_path):
    source, folder = str(tmp_path / "in" / "t.parquet"), str(tmp_path / "in")
    for rows in (5, 9):
        spark.range(rows).write.mode("overwrite").parquet(source)
        assert written(spark, "replaced", (folder,), lambda: spark.read.parquet(source)).count() == rows


def test_trees_share_rows_of_a_large_table(spark):
    matrix = spark.range(200_000).select("id", F.rand(1).alias("x"))
    sample = sample_for_trees(matrix, "id", ["x"], 200_000)
    assert dict(sample.groupBy("tree").count().collect()) == {tree: 256 for tree in range(300)}
    # A row serves as many trees as independent draws give.
    served, rate = dict(sample.groupBy("id").count().groupBy("count").count().collect()), 256 / 200_000
    expected = {k: 200_000 * comb(300, k) * rate ** k * (1 - rate) ** (300 - k) for k in (1, 2, 3)}
    assert all(abs(served[k] - n) < 5 * n ** 0.5 for k, n in expected.items())
    halves = sample.groupBy((F.col("tree") < 150).alias("early"), (F.col("id") < 100_000).alias("low")).count().collect()
    assert all(abs(r["count"] - 19_200) < 600 for r in halves)
