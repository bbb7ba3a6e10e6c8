"""Traversals of the supplier network: shortest chains, clusters and entity neighbourhoods.

These are iterative: each round is a handful of joins and grouped minimums over the whole
frontier, and each round's result is checkpointed to the shared checkpoint folder so the
lineage stays one round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.operators.skew import DEFAULT_CELL_ROWS
from procnet.operators.spend import ordered_positions
from procnet.session import checkpoint_root
from procnet.sources.graph_store import stored

# Turns of leaving out suppliers that no shortest chain passes.
PRUNINGS = 2


def undirected(links: DataFrame) -> DataFrame:
    """Both directions of every link as distinct (u, v) rows, self-links dropped."""
    e = links.select("src", "dst").where(F.col("src") != F.col("dst"))
    return (e.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(e.select(F.col("dst").alias("u"), F.col("src").alias("v")))
            .distinct())


def _marked_sets(members: DataFrame, of: str, held: str) -> DataFrame:
    """The size of each set of ``held`` and a mark of 128 bits, the same for equal sets only."""
    mark = F.struct(F.bit_xor(F.xxhash64(held)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), held)).alias("b"), F.count(F.lit(1)).alias("size"))
    return members.groupBy(of).agg(mark.alias("mark"))


def _passable(members: DataFrame, ends: DataFrame) -> DataFrame:
    """The memberships (node, group) that smallest shortest chains between ``ends`` can use.

    A chain comes to a supplier through one group and leaves through another, so a supplier in
    one group only is of use as an end. Of suppliers in the same groups a smallest chain passes
    the smallest, and groups with the same members are one group. What is left out leaves others
    without a second group; few are found after the first ``PRUNINGS`` turns.
    """
    for _ in range(PRUNINGS):
        inner = _marked_sets(members, "node", "group").where("mark.size > 1").groupBy("mark").agg(F.min("node").alias("node"))
        members = members.join(inner.select("node").unionByName(ends).distinct(), "node", "left_semi")
        groups = _marked_sets(members, "group", "node").where("mark.size > 1").groupBy("mark").agg(F.min("group").alias("group"))
        members = stored(members.join(groups.select("group"), "group", "left_semi"), "search-members")
    return members


def _next_level(frontier: DataFrame, before: DataFrame, groups: DataFrame) -> DataFrame:
    """The suppliers first reached from ``frontier``, through the groups of its suppliers.

    Of several ways to a group the smallest path is carried on, so a group is opened once a
    level, however many of its members are in the frontier. A large group is opened in parts.
    The group that a supplier was reached by has been opened and is not opened again for it.
    What the frontier is linked to and has been reached already lies in the frontier itself or
    in the level ``before`` it.
    """
    search = ["end", "forward"]
    opened = (frontier.join(groups.select("node", "group", "parts"), "node").where(F.col("group") != F.col("by"))
              .groupBy(*search, "group").agg(F.min("path").alias("path"), F.first("parts").alias("parts")))
    near = before.select(*search, "node").unionByName(frontier.select(*search, "node"))
    inside = (opened.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .join(groups.select("group", "part", "node"), ["group", "part"])
              .groupBy(*search, "node").agg(F.min(F.struct("path", F.col("group").alias("by"))).alias("_way"))
              .join(near, [*search, "node"], "left_anti"))
    # Paths from sources grow at their end, paths to targets at their start.
    node, path = F.array("node"), F.col("_way.path")
    return stored(inside.select(*search, "node", F.when(F.col("forward"), F.concat(path, node)).otherwise(F.concat(node, path)).alias("path"),
                                F.col("_way.by").alias("by")), "search-level")


def supplier_shortest_path(suppliers: DataFrame, sized: DataFrame, pairs: DataFrame,
                           max_hops: int | None = None, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Shortest undirected chain of links for each (source_id, target_id) pair.

    ``sized`` holds the memberships behind the links (see ``sized_groups``): each step goes
    from a supplier to a group and on to its members, and no pair of members is built. All
    sources and all targets are searched from at once, one step a round. A pair is done when
    its two searches meet half-way, or when one of them has nowhere left to go. Of several
    shortest chains the smallest wins, compared supplier by supplier. No row when source
    equals target, an end is unknown, or no chain exists.

    Suppliers are searched by their place in the order of ids, which compares like the id and
    takes 4 bytes, and only those that a chain can pass are searched (see ``_passable``).
    """
    spark = suppliers.sparkSession
    linked = suppliers.select("supplier_id", "supplier_name").join(sized.select("supplier_id"), "supplier_id", "left_semi")
    nodes = stored(ordered_positions(linked, [F.col("supplier_id")], "node"), "search-nodes")
    members = sized.join(nodes.select("supplier_id", "node"), "supplier_id").select(
        "node", F.unhex(F.md5(F.concat_ws("\u0000", "link_type", "group_key"))).alias("group"))
    pair = ["source", "target"]
    place = lambda end: nodes.select(F.col("supplier_id").alias(f"{end}_id"), F.col("node").alias(end))
    remaining = stored(pairs.select("source_id", "target_id").distinct().where(F.col("source_id") != F.col("target_id"))
                       .join(place("source"), "source_id").join(place("target"), "target_id").select(*pair), "search-pairs")

    def ends(of: DataFrame) -> DataFrame:
        return of.select(F.inline(F.array(*[F.struct(F.col(end).alias("end"), F.lit(end == "source").alias("forward")) for end in pair]))).distinct()

    def side(df: DataFrame, end: str, *columns: str) -> DataFrame:
        return df.where(F.col("forward") == F.lit(end == "source")).select(F.col("end").alias(end), "node", *columns)

    members = _passable(members, ends(remaining).select(F.col("end").alias("node")).distinct())
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / F.lit(cell_rows)).cast("int").alias("parts"))
    sizes = stored(sizes.withColumn("id", F.monotonically_increasing_id()), "search-sizes")
    groups = stored(members.join(sizes, "group").select("node", F.col("id").alias("group"), "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")),
                    "search-groups")
    level = stored(ends(remaining).select("end", "forward", F.col("end").alias("node"), F.array("end").alias("path"), F.lit(-1).cast("bigint").alias("by")),
                   "search-level")
    before, found, hops = level.limit(0), [], 0
    while max_hops is None or hops < max_hops:
        hops += 2
        frontier = level.join(ends(remaining), ["end", "forward"], "left_semi")
        before, level = level, _next_level(frontier, before, groups)
        # A search meets those as deep as itself, and on chains of odd length those a step behind.
        sources = side(level, "source", F.col("path").alias("to"))
        targets = side(before.unionByName(level), "target", F.col("path").alias("onward"))
        path = F.concat("to", F.slice("onward", 2, F.size("onward")))
        ways = (remaining.join(sources, "source").join(targets, ["target", "node"]).groupBy(*pair)
                .agg(F.min(F.struct(F.size(path).alias("size"), path.alias("path"))).alias("_best")).select(*pair, "_best.path"))
        alive = (remaining.join(sources.select("source"), "source", "left_semi").join(targets.select("target"), "target", "left_semi")
                 .join(ways, pair, "left"))
        alive = stored(alive, "search-pairs")
        found.append(alive.where("path is not null" if max_hops is None else f"size(path) <= {max_hops + 1}"))
        remaining = alive.where("path is null").select(*pair)
        if remaining.isEmpty():
            break
    none = spark.createDataFrame([], "source int, target int, path array<int>")
    steps = reduce(DataFrame.unionByName, found, none).select(*pair, F.posexplode("path").alias("_pos", "node"))
    chains = (steps.join(nodes, "node").groupBy(*pair)
              .agg(F.sort_array(F.collect_list(F.struct("_pos", "supplier_id", "supplier_name"))).alias("_steps")))
    ids = F.col("_steps.supplier_id")
    return chains.select(F.element_at(ids, 1).alias("source_id"), F.element_at(ids, -1).alias("target_id"), ids.alias("path_ids"),
                         F.col("_steps.supplier_name").alias("chain"), (F.size("_steps") - 1).cast("bigint").alias("hops"))


def shortest_path_edges(paths: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per step of each path; ``rel`` is the smallest link type joining the step.

    The link types are those of the groups that hold both ends of the step.
    """
    n = F.size("path_ids") - 1
    steps = paths.select("source_id", "target_id", F.posexplode(F.arrays_zip(
        F.slice("path_ids", 1, n).alias("src"), F.slice("path_ids", 2, n).alias("dst"))).alias("_pos", "_s"))
    steps = steps.select("source_id", "target_id", (F.col("_pos") + 1).cast("int").alias("step"),
                         F.col("_s.src").alias("src"), F.col("_s.dst").alias("dst"))
    of = lambda end: groups.select(F.col("supplier_id").alias(end), "link_type", "group_key")
    return (steps.join(of("src"), "src").join(of("dst"), ["dst", "link_type", "group_key"], "left_semi")
            .groupBy("source_id", "target_id", "step", "src", "dst").agg(F.min("link_type").alias("rel"))
            .select("source_id", "target_id", "step", "src", "rel", "dst"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node touched by a link; the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which turn
    each component into a star around its smallest node in a logarithmic number of
    rounds. Every step is a grouped minimum and a join on node keys.
    """
    checkpoint_root(links.sparkSession)

    def norm(e: DataFrame, a: str, b: str) -> DataFrame:
        return (e.where(F.col(a) != F.col(b))
                .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct())

    edges = norm(links.select("src", "dst"), "src", "dst").checkpoint()
    size = edges.count()
    while True:
        both = (edges.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
                .unionByName(edges.select(F.col("hi").alias("a"), F.col("lo").alias("b"))))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(low, "a")
                 .select(F.col("b").alias("x"), F.col("m").alias("y")))
        edges_l = norm(large, "x", "y").checkpoint()
        low_nbr = edges_l.groupBy("hi").agg(F.min("lo").alias("m"))
        with_m = edges_l.join(low_nbr, "hi")
        small = (with_m.select(F.col("lo").alias("x"), F.col("m").alias("y"))
                 .unionByName(with_m.select(F.col("hi").alias("x"), F.col("m").alias("y"))))
        new_edges = norm(small, "x", "y").checkpoint()
        new_size = new_edges.count()
        if new_size == size and new_edges.join(edges, ["lo", "hi"], "left_anti").isEmpty():
            break
        edges, size = new_edges, new_size
    centres = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    leaves = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return centres.unionByName(leaves).distinct()


def linked_supplier_clusters(links: DataFrame) -> DataFrame:
    """Suppliers with at least one link, their cluster (smallest member) and its size."""
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("supplier_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def network_edges(contract_edges: DataFrame, links: DataFrame) -> DataFrame:
    """Edges of the entity network: awarded and supplied contract edges plus supplier links."""
    return (contract_edges.where(F.col("rel").isin("AWARDED", "SUPPLIED")).select("src", "rel", "dst")
            .unionByName(links.select("src", F.col("link_type").alias("rel"), "dst")))


def entity_network(contract_edges: DataFrame, links: DataFrame, seeds: DataFrame,
                   hops: int = 2) -> DataFrame:
    """Edges around each seed whose nearer endpoint is at most ``hops - 1`` edges away.

    ``depth`` is one more than that nearer distance. Method edges are skipped; seeds absent
    from the network give no rows.
    """
    checkpoint_root(seeds.sparkSession)
    edges = network_edges(contract_edges, links)
    adj = undirected(edges.select("src", "dst")).checkpoint()
    nodes = adj.select(F.col("u").alias("node")).distinct()
    level = (seeds.select(F.col(seeds.columns[0]).alias("seed_id")).distinct()
             .join(nodes.withColumnRenamed("node", "seed_id"), "seed_id", "left_semi")
             .select("seed_id", F.col("seed_id").alias("node"), F.lit(0).alias("dist"))
             .checkpoint())
    reached = level
    for d in range(1, hops):
        nxt = (level.join(adj, level["node"] == adj["u"])
               .select("seed_id", F.col("v").alias("node"))
               .join(reached.select("seed_id", "node"), ["seed_id", "node"], "left_anti")
               .distinct().withColumn("dist", F.lit(d)).checkpoint())
        reached = reached.unionByName(nxt).checkpoint()
        level = nxt
    by_src = edges.join(reached.select("seed_id", F.col("node").alias("src"), "dist"), "src")
    by_dst = edges.join(reached.select("seed_id", F.col("node").alias("dst"), "dist"), "dst")
    near = by_src.select("seed_id", "src", "rel", "dst", "dist").unionByName(
        by_dst.select("seed_id", "src", "rel", "dst", "dist"))
    return (near.groupBy("seed_id", "src", "rel", "dst")
            .agg((F.min("dist") + 1).cast("int").alias("depth")))
