"""Groups of similar sets among texts that met in a bucket, without listing the pairs of a bucket.

Each text is compared with one hub of its bucket: the one that met most others, which is usually the
original of a family of copies.  Texts around a hub that are still in different groups are told apart
by how they differ from it: with D(x) for the tokens that only one of x and the hub has, x and y
differ in |D(x)| + |D(y)| - 2 |D(x) and D(y)| tokens.  So they are similar only if both are so near to
the hub that the nearest text is similar to them as well, or if they share rare differences, on which
they are joined.  No similar pair that met in a bucket is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.operators.graph import connected_components
from ridewire.session import cut_lineage


def hub_pairs(meetings: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket's hub and each other text in it, from ``meetings`` (token, node, weight).

    The hub is the text with the largest weight.
    """
    hubs = meetings.groupBy("token").agg(F.max(F.struct("weight", "node")).alias("_hub"), F.count("*").alias("_n")) \
        .filter("_n > 1").select("token", F.col("_hub.node").alias("a"))
    return cut_lineage(meetings.join(hubs, "token").select("a", F.col("node").alias("b")).filter("a != b").distinct())


def _sides(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of both sets, named a_... and b_..."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}")
                                         for c in sets.columns]), side)
    return pairs


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, near: Column) -> DataFrame:
    """The pairs (a, b) that are ``near`` and, on the full sets, similar."""
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    total = F.size("a_shingles") + F.size("b_shingles")
    return _sides(pairs, sets).filter(near).filter(100 * shared >= percent * (total - shared)).select("a", "b")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining the components that ``links`` (a, b) connect."""
    ends = links
    for side in ("a", "b"):
        ends = ends.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")), side)
    edges = cut_lineage(ends.select(F.greatest("_a", "_b").alias("hi"), F.least("_a", "_b").alias("lo"))
                        .filter("hi != lo").distinct())
    if edges.isEmpty():
        return groups
    return cut_lineage(connected_components(groups, edges, "component"))


def _around_hubs(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int
                 ) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of texts around one hub that may be similar although they are in different groups.

    ``pairs`` holds the hubs (a) and the texts around them (b).  With g(x) = (100 + percent) |D(x)| -
    (100 - percent) |x|, texts x and y are similar exactly if g(x) + g(y) <= 2 (100 + percent)
    |D(x) and D(y)|.  The first result pairs each text with the one of least g, which covers every
    pair that needs no shared difference; the second holds pairs that share one early enough, rare
    differences first.
    """
    around = pairs.join(groups.withColumnRenamed("node", "b"), "b")
    several = around.groupBy("a").agg(F.min("component").alias("_x"), F.max("component").alias("_y")) \
        .filter("_x != _y").select("a")
    differs = F.concat(F.array_except("a_shingles", "b_shingles"), F.array_except("b_shingles", "a_shingles"))
    members = _sides(around.join(several, "a"), sets.select("node", "shingles")).select(
        F.col("a").alias("hub"), F.col("b").alias("node"), "component",
        F.size("b_shingles").alias("_size"), differs.alias("_differs"))
    members = cut_lineage(members.withColumn(
        "g", (100 + percent) * F.size("_differs") - (100 - percent) * F.col("_size")))
    least = members.groupBy("hub").agg(F.min(F.struct("g", "node")).alias("_least"))
    nearest = members.join(least, "hub").filter("node != _least.node and g + _least.g <= 0") \
        .select(F.col("node").alias("a"), F.col("_least.node").alias("b"))

    tokens = members.join(least, "hub").select("hub", "node", "component", "g", F.col("_least.g").alias("_g"),
                                               F.size("_differs").alias("_n"), F.explode("_differs").alias("token"))
    counts = tokens.groupBy("hub", "token").agg(F.count("*").alias("_count"))
    rare_first = Window.partitionBy("hub", "node").orderBy("_count", "token")
    # At the first difference that two texts share, at most ``left`` shared ones are left in either.
    left = (F.col("_n") - F.row_number().over(rare_first) + 1) * 2 * (100 + percent)
    placed = cut_lineage(tokens.join(counts, ["hub", "token"]).withColumn("left", left)
                         .filter("_count > 1 and left >= g + _g").select("hub", "token", "node", "component", "g", "left"))
    # Keep only what can still meet a text of another group at this difference.
    room = placed.groupBy("hub", "token").agg(
        F.min("g").alias("_g"), F.max(F.col("left") - F.col("g")).alias("_room"),
        F.min("component").alias("_x"), F.max("component").alias("_y")).filter("_x != _y")
    placed = placed.join(room, ["hub", "token"]).filter("g + _g <= left and g <= _room")
    one, other = (placed.select("hub", "token", *[F.col(c).alias(f"{side}_{c}") for c in
                                                  ("node", "component", "g", "left")]) for side in ("a", "b"))
    meets: Column = ((F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component"))
                     & (F.col("a_g") + F.col("b_g") <= F.least("a_left", "b_left")))
    together = one.join(other.withColumnsRenamed({"hub": "_hub", "token": "_token"}),
                        (F.col("hub") == F.col("_hub")) & (F.col("token") == F.col("_token")) & meets)
    return nearest, together.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def similar_groups(pairs: DataFrame, sets: DataFrame, percent: int, near: Column | None = None) -> DataFrame:
    """(node, component) of the sets that ``pairs`` of hubs and texts name; the component is one of its nodes.

    ``sets`` (node, shingles) are linked if their Jaccard similarity is at least ``percent``
    hundredths.  ``near`` is a cheaper test that similar pairs always pass, on the columns of ``sets``
    with a_ and b_ before their names.
    """
    near = F.lit(True) if near is None else near
    groups = _joined(sets.select("node", F.col("node").alias("component")), _similar(pairs, sets, percent, near))
    for close in _around_hubs(pairs, groups, sets, percent):
        groups = _joined(groups, _similar(close, sets, percent, near))
    return groups
