"""Exact numbering must not depend on partitioning."""

import pandas as pd
import pytest

from eventlearn.operators.ordering import dense_codes, first_rows, row_numbers


@pytest.mark.parametrize("partitions", [1, 5, 700])
def test_row_numbers_are_gapless_per_group(spark, partitions):
    rows = [(i % 3 or None, (i * 7919) % 1000, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, id int").repartition(7)
    out = row_numbers(df, ["k", "id"], group_by=["g"], out="rn",
                      num_partitions=partitions).toPandas()
    assert len(out) == 500
    for g, part in out.groupby("g", dropna=False):
        part = part.sort_values(["k", "id"])
        assert part["rn"].tolist() == list(range(len(part)))


@pytest.mark.parametrize("partitions", [1, 9])
def test_dense_codes_follow_natural_order(spark, partitions):
    values = [(-10,), (-5,), (10,), (2,), (2,), (None,), (9007199254740993,)]
    df = spark.createDataFrame(values, "v bigint")
    got = dense_codes(df, "v", num_partitions=partitions).orderBy("code").toPandas()
    assert got["v"].tolist() == [-10, -5, 2, 10, 9007199254740993]
    assert got["code"].tolist() == [0, 1, 2, 3, 4]


def test_string_codes_use_code_points(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a ",), ("a",)], "s string")
    got = dense_codes(df, "s").orderBy("code").toPandas()["s"].tolist()
    assert got == sorted(["b", "B", "é", "a ", "a"])


def test_first_rows_keep_whole_first_row(spark):
    df = spark.createDataFrame([(1, 5, "x", None), (1, 2, "y", "m"), (2, 9, None, "z")],
                               "k int, pos int, a string, b string")
    got = first_rows(df, ["k"], "pos", ["a", "b"]).orderBy("k").toPandas()
    expected = pd.DataFrame({"k": [1, 2], "a": ["y", None], "b": ["m", "z"], "pos": [2, 9]})
    assert got.to_dict("records") == expected.to_dict("records")
