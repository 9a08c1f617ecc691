"""Running values, isotonic fits and rules against plain loops over small made-up rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators.isotonic import isotonic_fit, pool_falling
from larkspur.operators.running import running_count, running_max
from larkspur.operators.stats import chi_square_by_group
from larkspur.plans import points


@pytest.fixture
def many_slices(spark):
    """Keeps small shuffles in all of their partitions, as large ones are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    former = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, former)


def test_running_values_of_a_busy_key(spark, many_slices):
    pick = random.Random(7)
    keys = ["busy"] * 900 + [None] * 50 + [f"k{n % 40}" for n in range(100)]
    rows = [(k, n, pick.choice([None, None, None, pick.randint(0, 10**6)])) for n, k in enumerate(keys)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    greatest, count, expected = {}, Counter(), {}
    for k, at, v in sorted(rows, key=lambda r: r[1]):
        greatest[k] = max((x for x in (greatest.get(k), v) if x is not None), default=None)
        count[k] += 1
        expected[at] = (greatest[k], count[k])
    found = running_count(running_max(table, ["k"], ["at"], F.col("v"), "top"), ["k"], ["at"], "place")
    assert found.columns == ["k", "at", "v", "top", "place"]
    assert {r.at: (r.top, r.place) for r in found.collect()} == expected
    latest = running_max(table, [], ["at"], F.when(F.col("k").isNull(), F.struct("at", "v")), "latest")
    assert all(r.latest is None or r.latest.at == min(r.at, 949) for r in latest.collect())


def test_running_values_of_no_rows(spark):
    empty = spark.createDataFrame([], "k string, at long")
    assert running_count(empty, ["k"], ["at"], "place").count() == 0


@pytest.mark.parametrize("group", [1 << 18, 40])
def test_isotonic_fit(spark, many_slices, group):
    pick = np.random.default_rng(3)
    x = np.r_[pick.integers(0, 300, 500), np.arange(300, 400)].astype(float)
    y = np.r_[np.sin(x[:500] / 40) + pick.normal(0, 0.3, 500), np.linspace(1, -3, 100)]
    names, which, counts = np.unique(x, return_inverse=True, return_counts=True)
    first, total, weight = pool_falling(np.bincount(which, y).tolist(), counts.astype(float).tolist())
    fitted = np.repeat(np.array(total) / weight, np.diff([*first, len(names)]))
    least = [max(np.average(y[(x >= names[a]) & (x <= names[k])]) for a in range(k + 1)) for k in (0, 5, len(names) - 1)]
    assert fitted[-1] == pytest.approx(least[-1])  # the last value is the greatest mean of any tail
    rows = [*zip(x.tolist(), y.tolist()), (None, 1.0), (5.0, None)]
    found = sorted(isotonic_fit(spark.createDataFrame(rows, "x double, y double"), F.col("x"), F.col("y"), group).collect())
    assert [r.x for r in found] == names.tolist() and [r.fitted for r in found] == pytest.approx(fitted.tolist())


def test_isotonic_fit_of_nothing(spark):
    assert isotonic_fit(spark.createDataFrame([], "x double, y double"), F.col("x"), F.col("y")).count() == 0


def test_chi_square_by_group(spark):
    counts = {("a", "x"): 43, ("a", "y"): 9, ("b", "x"): 400, ("b", "y"): 30, ("b", "z"): 5, ("c", "z"): 2}
    table = spark.createDataFrame([(*k, n) for k, n in counts.items()], "site string, browser string, n long")
    tail = spark.sparkContext._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ
    of_browser, total = Counter(), sum(counts.values())
    for (_, b), n in counts.items():
        of_browser[b] += n
    for r in chi_square_by_group(table, "site", "browser", "n").collect():
        size = sum(n for (s, _), n in counts.items() if s == r.site)
        expected = {b: size * n / total for b, n in of_browser.items()}
        statistic = sum((counts.get((r.site, b), 0) - e) ** 2 / e for b, e in expected.items())
        assert (r.total, r.degrees_of_freedom) == (size, 2)
        assert r.statistic == pytest.approx(statistic) and r.p_value == pytest.approx(tail(1.0, statistic / 2), abs=1e-9)
    alone = chi_square_by_group(table.where("browser = 'x'"), "site", "browser", "n").collect()
    assert {(r.statistic, r.degrees_of_freedom, r.p_value) for r in alone} == {(0.0, 0, 1.0)}


def test_association_rules_of_larger_sets(spark, scratch):
    pick = random.Random(5)
    baskets = [[w for w in ("bread", "milk", "tea", "jam") if pick.random() < 0.7] for _ in range(60)]
    rows = [(k, b + b[:1] + [None] * (k % 9 == 0)) for k, b in enumerate(baskets)]
    spark.createDataFrame(rows, "basket_id long, items array<string>").write.parquet(f"{scratch}/baskets.parquet")
    share = lambda items: sum(set(items) <= set(b) for b in baskets)
    expected = {}
    for size in (2, 3, 4):
        for items in combinations(sorted(["bread", "milk", "tea", "jam"]), size):
            for c in items if share(items) >= 0.2 * 60 else ():
                rest = tuple(i for i in items if i != c)
                expected[rest, c] = (share(items), share(items) / share(rest), share(items) / share(rest) / (share([c]) / 60))
    found = {(tuple(r.antecedent), r.consequent): (r.freq, r.confidence, r.lift) for r in points.basket_association_rules(spark, scratch).collect()}
    assert len(found) > 20 and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
