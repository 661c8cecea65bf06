from pyspark.sql import Window, functions as F

from polarity.functions.ordering import key_at, value_at, with_positions
from polarity.operators.features import cap_vocabulary
from polarity.session import stored


def test_positions_across_buckets_match_a_global_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + (F.col("id") % 13)).alias("k")).repartition(5)
    got = with_positions(df, "k", "pos", rows_per_bucket=300)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("k")) - 1)
    bad = got.join(want, "k").where(F.col("pos") != F.col("want")).count()
    assert bad == 0
    assert got.count() == 5000


def test_string_keys_with_shared_prefixes(spark):
    words = [f"prefix{i:04d}" for i in range(700)] + ["a", "ab", "é", "zz", "prefix"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.pos for r in with_positions(df, "w", "pos", rows_per_bucket=50).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words, key=lambda s: s.encode()))}


def test_key_at(spark):
    df = spark.range(0, 1000).select((F.col("id") * 3).alias("k"))
    for k in (0, 500, 999):
        assert key_at(df, "k", k, keys_to_sort=10) == key_at(df, "k", k) == 3 * k
    assert key_at(df, "k", 1000) is None


def test_key_at_with_repeated_and_null_keys(spark):
    words = [None] * 3 + ["a"] * 200 + ["b", "é", "prefix1", "prefix2"] + ["zz"] * 50
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(3)
    want = sorted(words, key=lambda w: (w is not None, (w or "").encode()))
    for k in (0, 3, 202, 203, 204, 205, 206, 207, 256):
        assert key_at(df, "w", k, keys_to_sort=2) == want[k]


def test_capped_vocabulary_with_many_ties_at_the_cut(spark):
    rows = [(f"t{i:03d}", 9 if i % 50 == 0 else 2 if i % 3 else 1) for i in range(600)]
    stats = spark.createDataFrame(rows, "term string, total long").repartition(4)
    ranked = [t for t, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    for cap in (0, 1, 12, 13, 300, 599, 600, 700):
        assert {r.term for r in cap_vocabulary(stats, cap).collect()} == set(ranked[:cap])


def test_few_passes_find_the_cut_among_repeated_totals(spark):
    totals = spark.range(3_000_000).select(F.col("id").cast("string").alias("term"), (F.col("id") % 500).alias("total"))
    spark.sparkContext.setJobGroup("cut", "cut")
    try:
        kept = cap_vocabulary(totals, 900_100)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("cut")) <= 12
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert kept.agg(F.count("*"), F.min("total"), F.count_if(F.col("total") == 349)).first() == (900_100, 349, 100)


def test_value_at_a_position_among_repeated_values(spark):
    df = spark.createDataFrame([(v,) for v in (None, 5, 5, 2, 9, 2, 2)], "v long")
    assert [value_at(df, "v", k) for k in range(-1, 8)] == [None, None, 2, 2, 2, 5, 5, 9, None]


def test_stored_table_is_computed_once_and_read_by_column(spark):
    df = stored(spark.range(100).select("id", F.rand().alias("x"), F.lit("a").alias("y")))
    assert df.agg(F.sum("x")).first() == df.agg(F.sum("x")).first()
    assert "ReadSchema: struct<id:bigint>" in df.select("id")._jdf.queryExecution().toString()
