"""Property tests: operators agree with brute-force definitions on generated inputs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larkspur.functions.text import space_tokens
from larkspur.operators.ranking import with_position

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def disjoint_ranges(draw):
    cuts = sorted(draw(st.sets(st.integers(0, (1 << 32) - 1), min_size=2, max_size=40)))
    ranges = []
    for i in range(0, len(cuts) - 1, 2):
        ranges.append((cuts[i], cuts[i + 1], f"p{i % 5}"))
    return ranges


@SETTINGS
@given(st.lists(st.text(alphabet=" ab\tc中", max_size=12), min_size=1, max_size=30))
def test_tokens_rejoin_to_the_stripped_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    for v, toks in zip(values, [r[0] for r in df.select(space_tokens(F.col("v"))).collect()]):
        stripped = v.rstrip(" ")
        if v == "":
            assert toks == [""]
        elif stripped == "":
            assert toks == []
        else:
            assert " ".join(toks) == stripped and toks == stripped.split(" ")


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 10_000)), min_size=1, max_size=80, unique_by=lambda t: t[1]),
       st.integers(1, 9))
def test_positions_follow_the_order_on_any_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, "score INT, id INT").repartition(parts)
    out = with_position(df, [F.col("score").desc(), F.col("id").asc()])
    got = [(r["score"], r["id"]) for r in out.orderBy("position").collect()]
    assert got == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r["position"] for r in out.collect()) == list(range(1, len(rows) + 1))


def _ip_number_by_definition(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(p and all("0" <= ch <= "9" for ch in p) for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return values[0] * 16777216 + values[1] * 65536 + values[2] * 256 + values[3]


@SETTINGS
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789.", max_size=16),
    st.text(alphabet="0123456789. ,-+a", max_size=16),
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.tuples(*[st.integers(0, 255)] * 4).map(lambda t: ".".join(f"{x:03d}" for x in t)),
), min_size=1, max_size=40))
def test_ip_number_matches_its_definition(spark, texts):
    from larkspur.functions.ip import ip_number

    df = spark.createDataFrame([(t,) for t in texts], "ip STRING")
    got = [r[0] for r in df.select(ip_number(F.col("ip"))).collect()]
    assert got == [_ip_number_by_definition(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=40,
                unique_by=lambda t: (t[1], t[2])),
       st.integers(1, 6))
def test_combine_by_key_matches_its_definition(spark, rows, parts):
    from larkspur.operators.aggregates import combine_by_key

    data = [(k, g, o, str(o * 7 % 10)) for k, g, o in rows]
    df = spark.createDataFrame(data, "k STRING, g INT, o INT, v STRING").repartition(parts)
    got = {r["k"]: r["combined"] for r in combine_by_key(df, "k", "g", "o", "v").collect()}
    want = {}
    for key in {r[0] for r in data}:
        pieces = []
        for group in sorted({r[1] for r in data if r[0] == key}):
            vals = [r[3] for r in sorted(d for d in data if d[0] == key and d[1] == group)]
            pieces.append(vals[0] + "_" + "".join("@" + v for v in vals[1:]))
        want[key] = "$".join(pieces)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-5, 50)), min_size=1, max_size=40), st.integers(1, 6),
       st.integers(0, 3))
def test_two_level_aggregate_is_layout_free(spark, rows, parts, zero):
    from larkspur.operators.aggregates import two_level_aggregate

    df = spark.createDataFrame(rows, "g INT, v INT").repartition(parts)
    r = two_level_aggregate(df, "g", "v", zero).first()
    sums = {}
    for g, v in rows:
        sums[g] = sums.get(g, zero) + v
    product = float(zero)
    for s in sums.values():
        product *= s
    assert r["fold_total"] == zero + sum(sums.values())
    assert r["product_total"] == pytest.approx(product)


@SETTINGS
@given(st.sets(st.integers(-10_000, 10_000), min_size=1, max_size=60), st.integers(1, 7))
def test_bucket_layout_matches_its_definition(spark, ids, n):
    from larkspur.operators.layout import bucket_and_sort

    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT").repartition(3)
    parts = bucket_and_sort(df, "id", n).rdd.glom().collect()
    assert len(parts) == n
    for b, part in enumerate(parts):
        assert [r["id"] for r in part] == sorted(i for i in ids if i % n == b)
        assert [r["seq"] for r in part] == list(range(1, len(part) + 1))
