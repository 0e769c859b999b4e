"""Randomised checks of the core algorithms against plain Python: transitive merge
groups, distributed numbering and discount formulas."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlift.functions.ids import sequential_ids
from ledgerlift.operators.dedup import connected_components

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in edges:
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(members) for members in groups.values() for n in members}


@SLOW
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 15)), min_size=1, max_size=60))
def test_connected_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "node bigint, via bigint")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "via").collect()}
    assert got == _components(edges)


@SLOW
@given(st.lists(st.integers(-10_000, 10_000), unique=True, max_size=80), st.integers(-5, 5))
def test_sequential_ids_are_contiguous_in_order(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = sorted((r["k"], r["id"]) for r in sequential_ids(df, ["k"], start=start).collect())
    assert got == [(k, start + i) for i, k in enumerate(sorted(keys))]


def _formula(rates):
    terms = []
    for r in rates:
        if r is None or r == 0:
            continue
        text = format((r * 100).normalize(), "f")
        terms.append(text)
    return "+".join(terms) or None


rate = st.one_of(st.none(), st.decimals(min_value=Decimal("-0.9999"), max_value=Decimal("0.9999"),
                                        places=4))
