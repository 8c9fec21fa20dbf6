import random
import time

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerostar.operators.constraints import check_foreign_keys, check_key
from aerostar.operators.dimensions import MATCH, lookup
from aerostar.operators.numbering import assign_dense_keys, assign_dense_keys_grouped
from aerostar.plans.analytics import lower_median
from aerostar.session import written


def test_dense_keys_match_a_global_row_number(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 5), rng.random(), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, v double, i int").repartition(13)
    keyed, n = assign_dense_keys(df, ["g", "v", "i"], "k", start=100, partitions=7)
    assert n == 3000
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("g", "v", "i")) + 100)
    assert sorted(keyed.select("i", "k").collect()) == sorted(expected.select("i", "k").collect())


def test_grouped_keys_restart_per_group(spark):
    data = [("a" if i % 3 else "b", i) for i in range(500)]
    df = spark.createDataFrame(data, "g string, i int")
    keyed, sizes = assign_dense_keys_grouped(df, "g", ["i"], "k", {"b": 10}, partitions=5)
    w = Window.partitionBy("g").orderBy("i")
    expected = df.withColumn("k", F.row_number().over(w) + F.when(F.col("g") == "b", 10).otherwise(0))
    assert sorted(keyed.collect()) == sorted(expected.select("g", "i", "k").collect())
    assert sizes == {"a": 333, "b": 167}


def test_lookup_keeps_lines_without_a_member(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, key string")
    dim = spark.createDataFrame([("A", 7)], f"{MATCH} string, k int")
    assert sorted(lookup(lines, dim, F.upper("key"), [("k", "fk")]).collect()) == [(1, "a", 7), (2, "b", None), (3, None, None)]


def test_foreign_keys_count_missing_and_dangling_references(spark):
    facts = spark.createDataFrame([(1, 1), (1, 9), (None, 9), (5, None)], "a long, b long")
    members = spark.createDataFrame([(1,), (5,)], "k long")
    got = check_foreign_keys(facts, {"a": "dim", "b": "dim"}, {"dim": members})
    assert {tuple(r) for r in got.collect()} == {("a", 1, 0), ("b", 1, 2)}
    empty = check_foreign_keys(facts.limit(0), {"a": "dim"}, {"dim": members})
    assert [tuple(r) for r in empty.collect()] == [("a", 0, 0)]


def test_lower_median_matches_sorting(spark):
    rng = random.Random(11)
    data = [(g, rng.random(), i) for i, g in enumerate(rng.choice("abc") for _ in range(999))]
    df = spark.createDataFrame(data, "g string, v double, i int")
    got = {r["g"]: r["median_v"] for r in lower_median(df, "g", "v", "i").collect()}
    for g in "abc":
        values = sorted(v for gg, v, _ in data if gg == g)
        assert got[g] == values[(len(values) + 1) // 2 - 1]


def test_key_check_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k int")
    row = check_key(df, F.col("k"), "t.k").first()
    assert (row["rows"], row["null_keys"], row["repeated_keys"]) == (7, 1, 2)


def test_stored_tables_leave_no_shuffle_files(spark):
    def blocks():
        kept = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {block for block in kept.mkString(" ").split() if block.startswith("shuffle_")}

    before = blocks()
    assert written(spark.range(1000).repartition(3), "numbers").count() == 1000
    # Spark deletes them in the background; count() above shuffled a few rows of its own.
    deadline = time.time() + 20
    while len(blocks() - before) > 4 and time.time() < deadline:
        time.sleep(0.2)
    own = {block.split("_")[1] for block in blocks() - before}
    assert len(own) <= 1
