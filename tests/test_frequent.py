import random
from collections import Counter

from larkspur.operators.frequent import heavy_hitters


def test_heavy_hitters_find_every_frequent_value_with_exact_counts(spark):
    rng = random.Random(4)
    # one value holds a third of the rows; the rest follow a long tail
    values = ["hot"] * 6000 + [f"v{int(rng.paretovariate(1.1))}" for _ in range(12000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "t STRING").repartition(13)
    counters = 30
    exact = Counter(values)
    out = {r["t"]: r["count"] for r in heavy_hitters(df, "t", 10, counters=counters).collect()}
    assert len(out) == 10
    assert all(out[v] == exact[v] for v in out)
    threshold = 2 * len(values) / (counters + 1)
    must = {v for v, c in exact.items() if c > threshold}
    kth = sorted(exact.values(), reverse=True)[9]
    assert {v for v in must if exact[v] > kth} <= set(out)
    assert out["hot"] == 6000


def test_heavy_hitters_top_matches_exact_when_counters_suffice(spark):
    values = [f"x{i % 37}" for i in range(5000)] + ["y"] * 400
    df = spark.createDataFrame([(v,) for v in values], "t STRING").repartition(7)
    got = [(r["t"], r["count"]) for r in heavy_hitters(df, "t", 5).collect()]
    want = sorted(Counter(values).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == want


def test_a_flat_tail_still_gives_k_values(spark):
    df = spark.range(0, 60_000, numPartitions=4).selectExpr("concat('t', id % 20000) AS t")
    out = heavy_hitters(df, "t", 10, counters=100).collect()
    assert [r["count"] for r in out] == [3] * 10 and len({r["t"] for r in out}) == 10
