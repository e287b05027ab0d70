"""One odd message must not stop a job, and only one whole JSON object is a message."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.json import JsonObjects, epoch_to_timestamp

# Made-up messages.
GOOD = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1, "b": {"a": [2]}}\r\n\t']
BAD = ['{"a": 1}],"v":[{"a": 1}', '{"a": 1},"v":{"a": 1}', '{"a": 1}]} {"v": [{"a": 1}',
       "{'a': 1}", '{"a": NaN}', '{"a": 1}{"a": 1}', '{"a": 1},{"a": 1}', '{"a": 1}],[{"a": 1}', '{"a": 1} junk }', '[{"a": 1}]',
       '{"a": 1', "null", "", None]


@pytest.mark.parametrize("with_keys", [False, True])
def test_only_one_whole_object_is_read(spark, with_keys):
    df = spark.createDataFrame([(t, None if t is None else bytearray(t.encode())) for t in GOOD + BAD], "t string, value binary")
    js = JsonObjects(df, "value", ["a"], with_keys)
    rows = js.df.select("t", js.integer("a").alias("a"), (js.is_object if with_keys else js.integer("a").isNotNull()).alias("ok")).collect()
    assert [r.t for r in rows if r.a == 1] == GOOD
    assert [r.t for r in rows if r.ok] == GOOD


def test_epoch_numbers_out_of_range_are_null(spark):
    numbers = [0.0, 1.5e12, 1709620872123456789.0, 1e30, -1e30, 1e14, float("nan"), None]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    for ms in (True, False):
        got = [r[0] for r in df.select(F.unix_micros(epoch_to_timestamp(F.col("x"), ms))).collect()]
        assert got[0] == 0 and got[2:] == [None] * 6
    assert df.select(F.unix_micros(epoch_to_timestamp(F.col("x")))).collect()[1][0] == 1_500_000_000_000_000
