"""Jobs without an exact SQL statement, checked against brute force, laws and accuracy bars."""

import itertools
import math
import os

import numpy as np
import pytest

from larkspur.plans import clicks, points, visits


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _points(spark, sf):
    rows = spark.read.parquet(f"{sf}/labeled_points.parquet").collect()
    return [r for r in rows if r["features"] is not None and len(r["features"]) == 10]


def _accuracy(df):
    rows = df.collect()
    return sum(r["prediction"] == r["label"] for r in rows) / len(rows)


def test_classifiers_meet_bars(spark, sf):
    svm = points.linear_svm_classify(spark, sf)
    assert _accuracy(svm) >= 0.80
    assert all((r["raw"] > 0) == (r["prediction"] == 1.0) for r in svm.collect())
    assert _accuracy(points.decision_tree_classify(spark, sf)) >= 0.80
    assert _accuracy(points.logistic_regression_classify(spark, sf)) >= 0.85


def test_logistic_matches_newton_optimum(spark, sf):
    rows = [r for r in _points(spark, sf) if r["point_id"] % 5 in (0, 1, 2)]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.zeros(10)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y)
        h = x.T @ (x * (p * (1 - p))[:, None])
        w -= np.linalg.solve(h, g)
    got = {r["point_id"]: r["probability"] for r in points.logistic_regression_classify(spark, sf).collect()}
    test = [r for r in _points(spark, sf) if r["point_id"] % 5 not in (0, 1, 2)]
    for r in test:
        assert abs(got[r["point_id"]] - 1 / (1 + math.exp(-np.dot(r["features"], w)))) < 1e-3


def test_linear_regression_solves_normal_equations(spark, sf):
    rows = [r for r in _points(spark, sf) if r["target"] is not None]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["target"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = sorted((r["i"], r["weight"]) for r in points.linear_regression_fit(spark, sf).collect())
    assert np.allclose([g[1] for g in got], w, atol=1e-6)
    assert abs(w[0] - 2) < 0.2 and abs(w[1] + 1) < 0.2 and abs(w[2] - 0.5) < 0.2
    err = points.regression_error(spark, sf).first()
    mse = float(np.mean((x @ w - y) ** 2))
    assert err["n"] == len(rows) and abs(err["mse"] - mse) < 1e-6 and abs(err["rmse"] - math.sqrt(mse)) < 1e-6
    scored = {r["point_id"]: r["prediction"] for r in points.score_with_saved_model(spark, sf).collect()}
    assert all(abs(scored[r["point_id"]] - float(np.dot(r["features"], w))) < 1e-6 for r in _points(spark, sf))


def _pav(xs, ys):
    pooled = {}
    for x, y in zip(xs, ys):
        s, n = pooled.get(x, (0.0, 0))
        pooled[x] = (s + y, n + 1)
    keys = sorted(pooled)
    blocks = [[pooled[k][0] / pooled[k][1], pooled[k][1], [k]] for k in keys]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            v2, w2, k2 = out.pop()
            v1, w1, k1 = out.pop()
            out.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, k1 + k2])
    return {k: v for v, _, ks in out for k in ks}


def test_isotonic_matches_pool_adjacent_violators(spark, sf):
    rows = [r for r in _points(spark, sf) if r["target"] is not None]
    expected = _pav([r["features"][0] for r in rows], [r["target"] for r in rows])
    got = {r["x"]: r["fitted"] for r in points.isotonic_regression_fit(spark, sf).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_kmeans_laws(spark, sf):
    out = points.kmeans_clusters(spark, sf).collect()
    data = {r["point_id"]: np.array(r["features"]) for r in _points(spark, sf)}
    centres = []
    for c in (0, 1):
        members = np.array([data[r["point_id"]] for r in out if r["cluster"] == c])
        centres.append(members.mean(axis=0))
    assert centres[0][0] <= centres[1][0]
    closer = sum(np.sum((data[r["point_id"]] - centres[r["cluster"]]) ** 2)
                 <= np.sum((data[r["point_id"]] - centres[1 - r["cluster"]]) ** 2) + 1e-9 for r in out)
    assert closer >= 0.999 * len(out)
    assert abs(sum(r["dist2"] for r in out) - sum(np.sum((data[r["point_id"]] - centres[r["cluster"]]) ** 2)
                                                  for r in out)) < 1e-2 * sum(r["dist2"] for r in out)


def test_principal_components_match_numpy(spark, sf):
    x = np.array([r["features"] for r in _points(spark, sf)])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    got = {(r["i"], r["c"]): (r["loading"], r["variance"]) for r in points.principal_components(spark, sf).collect()}
    for c, k in enumerate(order):
        v = vecs[:, k] * (1 if vecs[np.argmax(np.abs(vecs[:, k])), k] > 0 else -1)
        assert all(abs(got[(i, c)][0] - v[i]) < 1e-6 for i in range(10))
        assert abs(got[(0, c)][1] - vals[k]) < 1e-6


def test_frequent_itemsets_match_brute_force(spark, sf):
    baskets = [set(x for x in r["items"] if x is not None) for r in spark.read.parquet(f"{sf}/baskets.parquet").collect()]
    need = math.ceil(0.2 * len(baskets))
    got = {tuple(r["items"]): r["freq"] for r in points.frequent_itemsets(spark, sf).collect()}
    expected = {}
    frequent_items = sorted(i for i in set().union(*baskets) if sum(i in b for b in baskets) >= need)
    for size in (1, 2, 3):
        for combo in itertools.combinations(frequent_items, size):
            # every subset of a frequent itemset is frequent, so only extend frequent ones
            if size > 1 and any(sub not in expected for sub in itertools.combinations(combo, size - 1)):
                continue
            n = sum(1 for b in baskets if b.issuperset(combo))
            if n >= need:
                expected[combo] = n
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    assert all(len(k) <= 3 for k in got)


def test_chi_square_report(spark, sf):
    r = clicks.site_share_chi_square(spark, sf).first()
    counts = {}
    for row in clicks.parse_click_records(spark, sf).where("valid").collect():
        counts[row["site"]] = counts.get(row["site"], 0) + 1
    e = sum(counts.values()) / len(counts)
    assert abs(r["statistic"] - sum((o - e) ** 2 / e for o in counts.values())) < 1e-6
    assert r["degrees_of_freedom"] == len(counts) - 1 and 0.0 <= r["p_value"] <= 1.0


def test_sampling_reports(spark, sf):
    n = spark.read.parquet(f"{sf}/visit_log.parquet").count()
    s = visits.sample_visits(spark, sf, 0.1, 7)
    assert abs(s.count() - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert s.select("visit_id").distinct().count() == s.count()
    split = points.train_test_split(spark, sf)
    total = split.count()
    train = split.where("split = 'train'").count()
    assert total == spark.read.parquet(f"{sf}/labeled_points.parquet").count()
    assert abs(train - 0.6 * total) <= 4 * math.sqrt(0.24 * total) + 1
