"""Positions within groups equal a plain row_number, also when one group dominates."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunelake.operators.ranking import positions_within_groups


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hot_share=st.floats(min_value=0.0, max_value=0.9), rows=st.integers(min_value=1, max_value=3000))
def test_positions_match_row_number(spark, hot_share, rows):
    hot = int(rows * hot_share)
    data = [("hot" if i < hot else f"k{i % 37}", (i * 7919) % 100_003, i) for i in range(rows)]
    df = spark.createDataFrame(data, "g string, o long, i long").repartition(5)
    got = positions_within_groups(df, ["g"], ["o", "i"], out="p", partitions=8)
    ref = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("o", "i")) - 1)
    assert got.join(ref, ["g", "o", "i"]).filter("p != r").count() == 0
    assert got.count() == rows
