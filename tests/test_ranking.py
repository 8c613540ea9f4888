"""Places in a global order, on rows that many tasks share."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.ranking import rows_below, with_positions


@pytest.fixture(scope="module")
def rows():
    """A third of the rows hold one value; some hold none."""
    rng = random.Random(4)
    return [(rng.choice([7, 7, rng.randrange(60), None] if rng.random() < 0.9 else [7]), i) for i in range(3000)]


def test_positions_follow_the_order(spark, rows):
    df = spark.createDataFrame(rows, "value int, id int").repartition(5)
    got = with_positions(df, [F.col("value").desc_nulls_last(), F.col("id").asc()]).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.value, r.id, r.position) for r in got] == [(v, i, p) for p, (v, i) in enumerate(want)]


def test_a_common_value_is_split_between_tasks(spark, rows):
    df = spark.createDataFrame(rows, "value int, id int")
    ranged = df.repartitionByRange(8, "value", "id").where("value = 7").select(F.spark_partition_id().alias("p"))
    assert ranged.distinct().count() > 1


def test_rows_below_each_value(spark, rows):
    df = spark.createDataFrame(rows, "value int, id int").repartition(5)
    order = lambda v: (v is not None, v or 0)
    values = [v for v, _ in rows]
    assert {r.value: (r.rows, r.below) for r in rows_below(df, "value").collect()} == {
        v: (values.count(v), sum(order(o) < order(v) for o in values)) for v in set(values)
    }


def test_no_rows(spark):
    none = spark.createDataFrame([], "value int, id int")
    assert with_positions(none, [F.col("value")]).count() == 0
    assert rows_below(none, "value").count() == 0
