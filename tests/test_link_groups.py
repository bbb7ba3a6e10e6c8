"""Supplier links as group memberships: the same links, clusters and chains as all pairs."""

import pytest

from procnet.operators import link_groups, network
from procnet.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_groups_hold_exactly_the_links(spark, scale):
    ctx = jobs.AuditContext(spark, f"{data_root()}/{scale}")
    members = {}
    for r in ctx.link_groups.collect():
        members.setdefault((r.link_type, r.group_key), []).append(r.supplier_id)
    got = {(a, b, kind) for (kind, _), group in members.items() for a in group for b in group if a < b}
    assert got == {(r.src, r.dst, r.link_type) for r in ctx.all_links.collect()}


def smallest_chain(links, source, target):
    best, level = {source: [source]}, [source]
    while level and target not in best:
        found = {}
        for node in level:
            for a, b in links:
                other = b if a == node else a if b == node else None
                if other is not None and other not in best:
                    found[other] = min(found.get(other, ["~"]), best[node] + [other])
        best |= found
        level = list(found)
    return best.get(target)


def test_chains_of_given_links(spark):
    """A long chain, a ring with two equally short ways, an office of many, and loose ends."""
    links = [(f"a{i:02}", f"a{i + 1:02}") for i in range(11)] + [("a00", "x"), ("x", "a02"), ("r1", "r2"), ("r2", "r3"), ("r1", "r4"), ("r3", "r4")]
    office = [f"o{i:02}" for i in range(40)]
    df = spark.createDataFrame([(*x, "L") for x in links] + [("r1", "r1", "L")], "src string, dst string, link_type string")
    groups = link_groups.groups_of_links(df).unionByName(
        spark.createDataFrame([("O", "office", o) for o in [*office, "a11", "r4"]], "link_type string, group_key string, supplier_id string"))
    links += [(a, b) for a in [*office, "a11", "r4"] for b in [*office, "a11", "r4"] if a < b]
    nodes = sorted({x for link in links for x in link})
    suppliers = spark.createDataFrame([(x, x.upper()) for x in [*nodes, "alone"]], "supplier_id string, supplier_name string")
    pairs = [("a00", "a11"), ("a11", "a00"), ("r1", "r3"), ("a00", "r2"), ("o01", "o30"), ("x", "x"), ("a00", "alone"), ("a00", "nobody"), ("a00", "a11")]
    table = spark.createDataFrame(pairs, "source_id string, target_id string")
    sized = link_groups.sized_groups(groups, cell_rows=8)
    for limit in (None, 3):
        rows = network.supplier_shortest_path(suppliers, sized, table, limit, cell_rows=8).collect()
        got = {(r.source_id, r.target_id): r.path_ids for r in rows}
        chains = {p: smallest_chain(links, *p) for p in pairs if p[0] != p[1]}
        want = {p: c for p, c in chains.items() if c and (limit is None or len(c) <= limit + 1)}
        assert got == want and len(rows) == len(want)
        assert all(r.chain == [x.upper() for x in r.path_ids] and r.hops == len(r.path_ids) - 1 for r in rows)


def test_chains_are_searched_without_dead_ends(spark):
    """An office of many leads nowhere but to its two members with another group."""
    office = [(i, b"office") for i in range(100)]
    others = [(0, b"left"), (200, b"left"), (1, b"right"), (201, b"right"), (2, b"branch"), (3, b"branch"), (4, b"copy"), (5, b"copy")]
    members = spark.createDataFrame(office + others, "node int, group binary")
    kept = network._passable(members, spark.createDataFrame([(200,), (201,)], "node int"))
    assert {(r.node, bytes(r.group)) for r in kept.collect()} == {(0, b"office"), (1, b"office"), *others[:4]}
