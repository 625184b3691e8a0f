from pyspark.sql import Window
from pyspark.sql import functions as F

from scoutbook.operators.sequence import sequence_number, top_k_per_group


def test_sequence_over_a_hot_group_equals_row_number(spark):
    # One group holds nine rows in ten, so it spans many range partitions.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(3)).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    df = df.unionByName(df.limit(5).withColumn("g", F.lit(None).cast("bigint")))
    order = [F.col("v").desc(), F.col("id")]
    got = sequence_number(df, ["g"], order, "seq", num_partitions=16)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "id", "seq").collect()), key=str) == \
        sorted(map(tuple, want.select("g", "id", "seq").collect()), key=str)


def test_salted_top_k_equals_plain_top_k(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 31 % 97).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id")]
    got = top_k_per_group(df, ["g"], order, 10, "place", "id", salts=8)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("place", F.row_number().over(w)).where("place <= 10")
    assert sorted(map(tuple, got.select("g", "id", "place").collect())) == \
        sorted(map(tuple, want.select("g", "id", "place").collect()))
