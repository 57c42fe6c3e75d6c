"""The trie of conversations: which beginnings they share, and what storing those once would save.

A node is a sequence of first turns; the conversations that begin with it are its members. A node is named
by its depth and its smallest member. Sums over subtrees come from centroid decomposition: a large
component is cut at the node that holds at least half of it while no child does, the totals below that node
are added along its path to the component's top, and the parts go on in the same way. The number of parts'
levels grows with the logarithm of the trie's size, however deep or wide it is, and parts that are small
enough are finished within a task.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.conversations import in_order, joined_digests, running_sums
from docmart.session import materialize

#: Turns of members below the top of a component that one task may finish.
SMALL_COMPONENT = 1 << 12
NODE = ["depth", "owner"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: (conv_id, depth, key_*, up_*, bytes, length). The keys of two
    prefixes are equal if their turns are; ``up`` are the keys of the prefix without its last turn."""
    rows = in_order(turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})).select(
        "conv_id", "piece", "pos", F.octet_length("text").cast("long").alias("bytes"),
        F.concat(F.length("role"), F.lit(":"), "role", F.sha2("text", 256)).alias("content"))
    rows = materialize(running_sums(rows, {"depth": F.lit(1)}))
    # A prefix is the set of its numbered turns, so a sum of hashes tells prefixes apart.
    digest = F.sha2(F.concat("depth", F.lit(":"), "content"), 256)
    part = lambda i: F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(28,0)")
    rows = running_sums(rows, {"key_a": part(0), "key_b": part(1)}).select(
        "conv_id", "depth", "key_a", "key_b", (F.col("key_a") - part(0)).alias("up_a"),
        (F.col("key_b") - part(1)).alias("up_b"), "bytes")
    zero = F.lit(0).cast("decimal(38,0)")
    top = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), *(
        zero.alias(k) for k in ("key_a", "key_b", "up_a", "up_b")), F.lit(0).cast("long").alias("bytes"))
    length = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return rows.unionByName(top).join(length, "conv_id", "left").withColumn("length", F.coalesce("length", F.lit(0)))


def _finish(owner: pd.Series) -> pd.Series:
    """Subtree totals within whole components; each is a list of nodes by depth."""
    return owner.map(lambda nodes: _component_totals([dict(n) if isinstance(n, dict) else n.asDict() for n in nodes]))


def _component_totals(nodes: list[dict]) -> list[tuple]:
    """(depth, owner, leaves, saved) of a component's nodes, the latter two summed over subtrees."""
    place = {(n["depth"], n["owner"]): i for i, n in enumerate(nodes)}
    parent = [place.get((n["depth"] - 1, n["parent"]), -1) for n in nodes]
    size = [n["size"] for n in nodes]
    totals = [[0, 0] for _ in nodes]
    components = [list(range(len(nodes)))]
    while components:
        members = components.pop()
        top = members[0]
        centre = min((i for i in members if 2 * size[i] >= size[top]), key=size.__getitem__)
        # Members lie by depth, so a parent's part is known before its children's.
        part, below = {centre: centre}, {}
        leaves, saved = nodes[centre]["leaves"], nodes[centre]["saved"]
        for i in members:
            if i != centre and parent[i] in part:
                part[i] = i if parent[i] == centre else part[parent[i]]
                below.setdefault(part[i], []).append(i)
                leaves, saved = leaves + nodes[i]["leaves"], saved + nodes[i]["saved"]
        lost, at = size[centre], centre
        while True:
            totals[at][0] += leaves
            totals[at][1] += saved
            size[at] -= lost
            if at == top:
                break
            at = parent[at]
        components += below.values()
        if rest := [i for i in members if i not in part]:
            components.append(rest)
    return [(n["depth"], n["owner"], *t) for n, t in zip(nodes, totals, strict=True)]


def subtree_totals(nodes: DataFrame, paths: DataFrame, small: int = SMALL_COMPONENT) -> DataFrame:
    """(depth, owner, leaves, saved) with both values summed over each node's subtree.

    ``nodes`` has depth, owner, parent (the parent's owner), size (turns of members at or below the node),
    leaves and saved; ``paths`` names the node (depth, owner, parent) at every depth of each conv_id.
    """
    finish = F.pandas_udf(_finish, "array<struct<depth long, owner long, leaves long, saved long>>")
    top = nodes.where("depth = 0").select("depth", "owner").first()
    if top is None:
        return nodes.select(*NODE, "leaves", "saved")
    live = nodes.withColumns({"top_depth": F.lit(top.depth), "top": F.lit(top.owner)})
    of_top, settled, added = ["top_depth", "top"], [], []
    while True:
        whole = live.groupBy(*of_top).agg(F.max("size").alias("whole"))
        marked = materialize(live.join(whole, of_top))
        settled.append(marked.where(F.col("whole") <= small).drop("whole"))
        live = marked.where(F.col("whole") > small)
        if live.isEmpty():
            break
        centres = materialize(live.where(F.col("size") * 2 >= F.col("whole")).groupBy(*of_top).agg(
            F.min_by(F.struct("depth", "owner", "size"), "size").alias("centre")))
        below = paths.select(F.col("conv_id").alias("owner"), (F.col("depth") - 1).alias("_at"),
                             F.col("owner").alias("_child"), F.col("parent").alias("_above"))
        # The node's own path tells whether it passes the centre, and by which child.
        placed = live.drop("whole").join(centres, of_top).withColumn("_at", F.col("centre.depth")).join(
            below, ["owner", "_at"], "left")
        is_centre = (F.col("depth") == F.col("centre.depth")) & (F.col("owner") == F.col("centre.owner"))
        is_below = F.coalesce((F.col("depth") > F.col("centre.depth")) & (F.col("_above") == F.col("centre.owner")), F.lit(False))
        placed = materialize(placed.withColumns({"_centre": is_centre, "_below": is_below}))
        totals = placed.where("_centre or _below").groupBy(*of_top).agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        upward = centres.join(totals, of_top).select("*", F.col("centre.owner").alias("conv_id")).join(
            paths, "conv_id").where(F.col("depth").between(F.col("top_depth"), F.col("centre.depth"))).select(
            *NODE, "leaves", "saved", F.col("centre.size").alias("_lost"))
        upward = materialize(upward)
        added.append(upward.drop("_lost"))
        live = placed.where("not _centre").join(upward.select(*NODE, "_lost"), NODE, "left").select(
            *NODE, "parent", (F.col("size") - F.coalesce("_lost", F.lit(0))).alias("size"), "leaves", "saved",
            F.when(F.col("_below"), F.col("_at") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            F.when(F.col("_below"), F.col("_child")).otherwise(F.col("top")).alias("top"))
    finished = reduce(DataFrame.unionByName, settled).groupBy(*of_top).agg(F.array_sort(F.collect_list(
        F.struct(*NODE, "parent", "size", "leaves", "saved"))).alias("nodes")).select(
        F.inline(finish("nodes")))
    return reduce(DataFrame.unionByName, [finished, *added]).groupBy(*NODE).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, small: int = SMALL_COMPONENT) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists every conv_id once, those without turns included; all are members of the root
    at depth 0. Turns are compared by role and text, a missing one counting as empty, and ordered by
    turn as ``in_order`` says. Per node: conv_id (its smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (bytes that its subtree
    saves by storing shared turns once) and ends_sha256, a digest of the members that end here.
    """
    prefixes = materialize(_prefixes(turns, conversations))
    key = ["depth", "key_a", "key_b"]
    nodes = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    nodes = materialize(nodes)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                         F.col("owner").alias("parent"))
    nodes = nodes.join(above, ["depth", "up_a", "up_b"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("owner")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    paths = materialize(prefixes.join(nodes.select(*key, "owner", "parent"), key).select(
        "conv_id", "depth", "length", "owner", "parent"))
    totals = subtree_totals(nodes.select(
        *NODE, "parent", "size", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), paths.drop("length"), small)
    ends = joined_digests(paths.where("depth = length").select(*NODE, "conv_id", F.col("conv_id").cast("string").alias("line")),
                          NODE, ["conv_id"], ",")
    return nodes.join(totals, NODE).join(ends, NODE, "left").select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
