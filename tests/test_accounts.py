"""Groups of linked accounts against a union-find, and recommendations on invented tastes."""

import collections

import pytest

from larkspur.plans.accounts import customer_orders, link_accounts, linked_accounts, recommend, recommend_products
from larkspur.session import load_table

ORDER = "customer string, ip string"


def expected_groups(orders):
    """{customer: (group, customers, addresses)} for (customer, address or None) pairs."""
    parent = {c: c for c, _ in orders}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    first = {}
    for customer, address in orders:
        if address is not None:
            a, b = sorted((root(customer), root(first.setdefault(address, customer))), key=str.encode)
            parent[b] = a
    customers = collections.Counter(root(c) for c in parent)
    addresses = collections.Counter(root(c) for c in first.values())
    return {c: (root(c), customers[root(c)], addresses[root(c)]) for c in parent}


def number(ip):
    parts = ip.split(".")
    ok = len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p) <= 255 for p in parts)
    return tuple(map(int, parts)) if ok else None


def found_groups(df):
    rows = df.collect()
    out = {r.customer: (r.group_id, r.customers, r.addresses) for r in rows}
    assert len(out) == len(rows)
    return out


def test_chains_and_invalid_addresses(spark):
    rows = [("b", "1.1.1.1"), ("c", "01.1.1.1"), ("c", "2.2.2.2"), ("a", "2.2.2.2"), ("a", "2.2.2.2"), ("é", "-"), ("", "-"), ("z", "9.9.9.9"), ("z", "8.8.8.8")]
    rows += [(f"chain{i:02d}", f"3.3.3.{j}") for i in range(40) for j in (i, i + 1)]  # each knows only its neighbours
    found = found_groups(link_accounts(spark.createDataFrame(rows, ORDER)))
    assert found["b"] == ("a", 3, 2) and found["é"] == ("é", 1, 0) and found["z"] == ("z", 1, 2)
    assert found["chain39"] == ("chain00", 40, 41)
    assert found == expected_groups([(c, number(ip)) for c, ip in rows])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, folder):
    orders = customer_orders(load_table(spark, f"{data_root}/{folder}", "order_events")).collect()
    assert found_groups(linked_accounts(spark, f"{data_root}/{folder}")) == expected_groups([(r.customer, number(r.ip)) for r in orders])


def test_no_orders(spark):
    assert link_accounts(spark.createDataFrame([], ORDER)).count() == 0
    assert recommend(spark.createDataFrame([], "customer string, sku string, orders long"), 3).count() == 0


def test_recommends_what_similar_customers_buy(spark):
    """Two invented tastes: everybody lacks one product of their own taste."""
    rows = [(f"{taste}{c}", f"{taste}-{p}", 1 + (c + p) % 3) for taste in "xy" for c in range(12) for p in range(8) if p != c % 8]
    rows += [("all", f"{taste}-{p}", 1) for taste in "xy" for p in range(8)]  # nothing is left to offer
    best = recommend(spark.createDataFrame(rows, "customer string, sku string, orders long"), 2).collect()
    first = {r.customer: r.sku for r in best if r.position == 1}
    assert first == {f"{taste}{c}": f"{taste}-{c % 8}" for taste in "xy" for c in range(12)}
    assert not {(r.customer, r.sku) for r in best} & {(c, p) for c, p, _ in rows}


def test_longer_lists_for_customers_of_many_products(spark):
    rows = [("many", f"p{i:03d}", 1) for i in range(70)] + [(f"few{c}", f"p{i:03d}", 1) for c in range(5) for i in range(c, 80, 5)]
    best = recommend(spark.createDataFrame(rows, "customer string, sku string, orders long"), 10).collect()
    assert sorted(r.sku for r in best if r.customer == "many") == [f"p{i:03d}" for i in range(70, 80)]
    assert all(sorted(r.position for r in best if r.customer == f"few{c}") == list(range(1, 11)) for c in range(5))


def test_every_customer_gets_products(spark, data_root):
    path = f"{data_root}/sf0.001"
    customers = {r.customer for r in customer_orders(load_table(spark, path, "order_events")).collect()}
    best = recommend_products(spark, path, 3).collect()
    assert {r.customer for r in best} == customers and len(best) == 3 * len(customers)
