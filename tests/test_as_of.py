"""The as-of join against a plain search. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from spendstate.operators.as_of import join_as_of


def test_versions_in_force_with_a_crowded_key(spark):
    rng = random.Random(3)
    key = lambda: rng.choice(["hot", "hot", "hot", "A", "a", "a ", None])
    versions = [(key(), rng.choice([None, *range(60)]), n % 7, f"v{n}") for n in range(300)]
    rows = [(n, key(), rng.choice([None, *range(-3, 70)])) for n in range(2000)]
    rows += rows[:50]
    found = join_as_of(
        spark.createDataFrame(rows, "n int, name string, at int").repartition(5),
        spark.createDataFrame(versions, "name string, since int, rank int, detail string"),
        "name", "at", "since", ["rank", "detail"],
    )
    want = []
    for n, name, at in rows:
        fitting = [v[1:] for v in versions if v[0] == name is not None and None not in (v[1], at) and v[1] <= at]
        want.append((n, name, at, *max(fitting, default=(None, None, None))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    nothing = spark.createDataFrame([], "name string, since int, detail string")
    alone = join_as_of(spark.createDataFrame(rows[:9], "n int, name string, at int"), nothing, "name", "at", "since", ["detail"])
    assert alone.where(F.col("since").isNull()).count() == 9


def test_a_crowded_key_is_split(spark):
    """Every row of one key: no partition of the stored rows holds most of them."""
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        rows = spark.range(8000).selectExpr("'hot' name", "id at")
        versions = spark.range(0, 8000, 100).selectExpr("'hot' name", "id since")
        found = join_as_of(rows, versions, "name", "at", "since", ["since"])
        assert found.where("since = at - at % 100").count() == 8000
        sizes = found.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 1 and max(size["count"] for size in sizes) < 6000
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
