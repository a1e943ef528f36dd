"""A signed-off list of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of hash trees, one tree per group, and the groups' roots are
the leaves of a last one. Whoever knows the root can check a single row with its
proof, without the rest of the data.

The rows of a tree are dealt to aligned blocks, and each block hashes its own part
of the tree. The upper part is built by a butterfly exchange: in round r, blocks
that differ only in digit r of their number swap the digests they have reached.
All of them hash the same parent, and each keeps what the others sent as the next
piece of its proof. After the last round every block knows the root and the way to
it, and nothing has to be sent back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep
from strata.operators.ids import assign_ids

#: For each level, the digests before and after one's own in its run of siblings.
PROOF = "array<struct<left:string,right:string>>"


def digest(*values: Column | str) -> Column:
    """SHA-256, in hex, of the values one after the other, each with its length or marked as null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = (F.col(leaf) if isinstance(leaf, str) else leaf).cast("string")
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, from the leaf's level up and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _around(run: Column, place: Column) -> Column:
    """What stands left and right of one digest of a run."""
    place = place.cast("int")
    return F.struct(
        F.array_join(F.slice(run, F.lit(1), place), "").alias("left"),
        F.array_join(F.slice(run, place + 2, F.greatest(F.size(run) - place - 1, F.lit(0))), "").alias("right"),
    )


def _levels(leaves: Column, go_on: Column, fanout: int, height: int) -> Column:
    """The digests of a block, level by level, up to one; ``height`` levels up if ``go_on``."""

    def parents(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / fanout).cast("int") - 1)
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * fanout + 1, F.lit(fanout)), ""), 256))
        return F.when(go_on | (F.size(nodes) > 1), F.array_append(levels, above)).otherwise(levels)

    start = F.array(leaves).cast("array<array<string>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(height)), start, parents)


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Lead the digests of each tree together: ``tree, place, root, proof`` for each node.

    ``nodes`` has one row per ``tree`` and ``place`` (from 0, without gaps), with the tree's number
    of nodes ``n`` and the ``node`` itself. A round is one shuffle of these rows.
    """
    nodes = nodes.select("tree", "place", "n", "node", F.array().cast(PROOF).alias("proof"))
    most, stride = nodes.agg(F.max("n")).first()[0] or 0, 1
    while stride < most:
        subtree, seat = F.floor(F.col("place") / stride), F.col("place") % stride
        # The last subtree may have fewer blocks than the others; they answer for the missing ones.
        short = F.col("n") - F.floor((F.col("n") - 1) / stride) * stride
        seats = F.when(
            (F.col("n") > stride) & (F.col("place") >= F.col("n") - short), F.sequence(seat, F.lit(stride - 1), short)
        ).otherwise(F.array(seat))
        group = (
            nodes.select("*", subtree.alias("subtree"), F.explode(seats).alias("seat"))
            .groupBy("tree", F.floor(F.col("subtree") / fanout).alias("run"), "seat")
            .agg(F.sort_array(F.collect_list(F.struct("subtree", "place", "n", "node", "proof"))).alias("members"))
        )
        parent = F.sha2(F.array_join("members.node", ""), 256)
        swapped = group.select(
            "tree", "seat", parent.alias("parent"), F.col("members.node").alias("digests"), F.posexplode("members").alias("own", "m")
        ).where(F.col("m.place") % stride == F.col("seat"))
        open_ = F.col("m.n") > stride
        nodes = swapped.select(
            "tree", "m.place", "m.n", F.when(open_, F.col("parent")).otherwise(F.col("m.node")).alias("node"),
            F.when(open_, F.array_append("m.proof", _around(F.col("digests"), F.col("own"))))
            .otherwise(F.col("m.proof")).cast(PROOF).alias("proof"),
        )
        stride *= fanout
    return nodes.select("tree", "place", F.col("node").alias("root"), "proof")


def build_manifest(
    rows: DataFrame, group_col: str, order_col: str, leaf_col: str, fanout: int = 8, height: int = 4
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry the digest of their content.

    Within a group, leaves stand in the order of ``order_col``. While there are several nodes, every
    ``fanout`` consecutive ones are hashed to one; the last run may be shorter, even a single one.
    What remains is the group's ``subroot``, and the subroots in the order of the groups, the null
    group first, lead to ``root`` in the same way. ``fold(leaf, proof)`` gives ``root``.

    Ties in the order are settled by the leaf, so equal rows may change places but no digest changes.
    A null in the order comes first. An empty table has no rows and no root. All columns are passed
    on, so select short ones; they must be sortable, and existing ones named like the new are replaced.
    Blocks hold ``fanout`` to the power of ``height`` rows, however large a group is.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = keep(
        rows.select(tree.alias("tree"), F.col(order_col).alias("key"), F.col(leaf_col).alias("leaf"),
                    F.monotonically_increasing_id().alias("tie"), F.struct(*names).alias("row")),
        "manifest-leaves",
    )
    numbered = assign_ids(leaves, ["tree", "key", "leaf", "tie"], "number", 0).drop("key", "tie")
    trees = keep(numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("n_rows")), "manifest-trees")

    width = fanout**height
    at = F.col("number") - F.col("first")
    blocks = (
        numbered.join(trees, "tree").groupBy("tree", "n_rows", F.floor(at / width).alias("place"))
        .agg(F.sort_array(F.collect_list(F.struct(at.alias("at"), "leaf", "row"))).alias("rows"))
    )
    blocks = keep(
        blocks.withColumn("levels", _levels(F.col("rows.leaf"), F.col("n_rows") > width, fanout, height)), "manifest-blocks"
    )
    tops = blocks.select(
        "tree", "place", F.ceil(F.col("n_rows") / width).alias("n"), F.element_at(F.element_at("levels", -1), 1).alias("node")
    )
    ways = keep(exchange(tops, fanout), "manifest-ways").withColumnsRenamed({"root": "subroot", "proof": "upper"})

    subroots = assign_ids(ways.where("place = 0").select("tree", F.col("subroot").alias("node")), ["tree"], "place", 0)
    last = exchange(subroots.select(F.lit("").alias("tree"), "place", F.lit(trees.count()).alias("n"), "node"), fanout)
    last = last.select("place", "root", F.col("proof").alias("top")).join(subroots.select("tree", "place"), "place").drop("place")

    def inner(item: Column, i: Column) -> Column:
        steps = []
        for level in range(height):
            place = F.floor(i / fanout**level)
            run = F.slice(F.element_at("levels", level + 1), (F.floor(place / fanout) * fanout + 1).cast("int"), F.lit(fanout))
            steps.append(F.when(F.size("levels") > level + 1, _around(run, place % fanout)))
        return F.struct(item["row"].alias("row"), F.filter(F.array(*steps), lambda s: s.isNotNull()).alias("lower"))

    proven = blocks.join(ways, ["tree", "place"]).join(keep(last, "manifest-root"), "tree")
    proven = proven.select("subroot", "root", "upper", "top", F.inline(F.transform("rows", inner)))
    return proven.select("row.*", "subroot", "root", F.concat("lower", "upper", "top").alias("proof"))
