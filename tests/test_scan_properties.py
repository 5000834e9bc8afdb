"""Property check: the chunked scans equal a plain window on random inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverwise.operators.scan import exclusive_prefix, range_chunk

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-20, 20)),
                min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 7))
def test_prefix_max_and_sum_equal_windows(spark, data, width):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "i long, g string, v long")
    got = exclusive_prefix(df, ["g"], [F.col("i")], range_chunk(F.col("i"), width),
                           {"m": (F.col("v"), "max"), "s": (F.col("v"), "sum")})
    w = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w)).withColumn("s", F.sum("v").over(w))
    key = lambda r: r["i"]
    a = [(r["i"], r["m"], r["s"]) for r in sorted(got.collect(), key=key)]
    b = [(r["i"], r["m"], r["s"]) for r in sorted(want.collect(), key=key)]
    assert a == b
