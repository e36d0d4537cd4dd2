"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a group, in order, are hashed in runs of
``fanout`` until one node is left, the group's subroot; the subroots are hashed
in the same way to the root. A row's proof holds the siblings on its way up, so
anyone with the root can check the row alone.

Leaves are dealt into aligned blocks, whose lower levels are hashed in one task
each. The upper levels are exchanged as in a butterfly: in each round, every
block meets one block of each sibling subtree, they swap the digests of their
subtrees, and each hashes the common ancestor for itself. So a round is one
small shuffle in groups of ``fanout`` rows, no block waits for a pass back down,
and after the last round every block holds the upper part of its proofs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved

# A block has so many leaves at most, and a power of the fanout.
BLOCK_LEAVES = 4096
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*fields) -> Column:
    """SHA-256 of a row: '-' for a NULL field, for any other its length in bytes, a colon and its value."""

    def framed(field) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def parents(nodes: list[str], fanout: int) -> list[str]:
    """The next level: one digest for each run of ``fanout`` nodes."""
    return [hashlib.sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def levels(leaves: list[str], fanout: int, height: int) -> list[list[str]]:
    """``leaves`` and the ``height`` levels above them."""
    tree = [leaves]
    for _ in range(height):
        tree.append(parents(tree[-1], fanout))
    return tree


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the position in its group from 0, and ``size``, the group's number of rows.

    Rows are sorted by ranges; a row's position follows from its position within
    the range and the number of the group's rows in earlier ranges, so a group of
    any size is spread over many tasks.
    """
    ranges = rows.repartitionByRange(F.col(group).asc_nulls_first(), *order).sortWithinPartitions(F.col(group).asc_nulls_first(), *order)
    numbered = saved(ranges.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    held = numbered.groupBy(group, F.shiftright("at", 33).alias("range")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        F.col(group).alias("__group"),
        F.col("range").alias("__range"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("__shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.shiftright("at", 33) == F.col("__range"))
    return numbered.join(starts, same).withColumn("place", F.col("at") + F.col("__shift")).drop("at", "__group", "__range", "__shift")


def _subtrees(fanout: int, height: int, with_proofs: bool):
    """Hash a block of leaves: return the digest of its top node, or every leaf with its proof up to there."""

    def hashed(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, up = table["size"][0].as_py(), 0
        while up < height and fanout**up < size:
            up += 1
        tree = levels(table["leaf"].to_pylist(), fanout, up)
        if not with_proofs:
            return table.slice(0, 1).select(["group", "block", "size"]).append_column("node", pa.array(tree[-1]))
        before, after = [], []
        for place in range(table.num_rows):
            for nodes in tree[:-1]:
                start = place - place % fanout
                before.append("".join(nodes[start:place]))
                after.append("".join(nodes[place + 1 : start + fanout]))
                place //= fanout
        siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(table.num_rows + 1) * up, pa.int32()), siblings)
        return table.drop_columns(["place", "size"]).append_column("proof", proof)

    return hashed


def _exchanged(blocks: DataFrame, fanout: int, most: int) -> DataFrame:
    """``blocks`` (group, block, blocks, node) with the group's top ``node`` and the ``proof`` that leads to it.

    In the round of ``stride``, a block's subtree has ``stride`` blocks. It meets
    the blocks at the same offset in the sibling subtrees. The last subtree may
    be too short for that; its last block then stands in at the missing offsets.
    """
    state, stride = blocks.withColumn("proof", F.array().cast(PROOF)), 1
    while stride < most:
        digit = F.floor(F.col("block") / stride) % fanout
        offset = F.col("block") % stride
        is_last = (F.col("block") == F.col("blocks") - 1) & (digit > 0)
        meets = state.withColumn("digit", digit).withColumn(
            "offset", F.explode(F.when(is_last, F.sequence(offset, F.lit(stride - 1).cast("long"))).otherwise(F.array(offset)))
        )
        run = Window.partitionBy("group", F.floor(F.col("block") / (stride * fanout)), "offset")
        met = meets.withColumn("run", F.array_sort(F.collect_list(F.struct("digit", "node")).over(run)))
        met = met.where(F.col("offset") == F.col("block") % stride)

        def joined(nodes: Column) -> Column:
            return F.array_join(nodes["node"], "")

        level = F.struct(
            joined(F.filter("run", lambda x: x["digit"] < F.col("digit"))).alias("before"),
            joined(F.filter("run", lambda x: x["digit"] > F.col("digit"))).alias("after"),
        )
        more = F.col("blocks") > stride
        state = saved(
            met.select(
                "group",
                "block",
                "blocks",
                F.when(more, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("node")).alias("node"),
                F.when(more, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"),
            ),
            "manifest-round",
        )
        stride *= fanout
    return state


def with_proofs(leaves: DataFrame, group: str, order: str, fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """``leaves`` with the ``subroot`` of its group, the ``root`` of all groups and its ``proof``.

    ``leaves`` has ``leaf``, the digest of the row as hex text. Groups are in the
    order of ``group``, NULL first, and their leaves in that of ``order``, NULL
    first and ties by digest; repeated rows are leaves of their own. The last run
    of a level may hold fewer nodes, even one, and is hashed too; a lone leaf is
    its group's subroot, and a lone subroot the root. ``proof`` has one element a
    level: the joined digests of the siblings before and after the node on the
    way up. Without leaves there are no rows. Other columns stay as they are, but
    for those named like one of the three.
    """
    height = 0
    while fanout ** (height + 1) <= block_leaves:
        height += 1
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    others = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    rows = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), "leaf", others)
    block = F.floor(F.col("place") / fanout**height).alias("block")
    placed = _placed(rows, "group", ["order", "leaf"]).select("group", block, "place", "size", "leaf", "row")
    kind = rows.schema["group"].dataType.simpleString()
    nodes = placed.select("group", "block", "place", "size", "leaf").groupBy("group", "block").applyInArrow(
        _subtrees(fanout, height, False), f"group {kind}, block bigint, size bigint, node string"
    )
    blocks = saved(
        nodes.select("group", "block", F.ceil(F.col("size") / fanout**height).alias("blocks"), "node"), "manifest-blocks"
    )
    upper = _exchanged(blocks, fanout, blocks.agg(F.max("blocks")).first()[0] or 0)
    # Subroots are the leaves of the tree above them.
    subroots = saved(
        _placed(upper.where("block = 0").select(F.lit(0).alias("all"), F.col("group").alias("name"), "node"), "all", ["name"]),
        "manifest-subroots",
    )
    tops = subroots.select(F.col("all").alias("group"), F.col("place").alias("block"), F.col("size").alias("blocks"), "node")
    above = (
        _exchanged(tops, fanout, subroots.count())
        .select(F.col("block").alias("place"), F.col("node").alias("root"), F.col("proof").alias("top"))
        .join(subroots.select("place", "name"), "place")
    )
    ends = upper.join(above, F.col("group").eqNullSafe(F.col("name"))).select(
        F.col("group").alias("__group"),
        F.col("block").alias("__block"),
        F.col("node").alias("subroot"),
        "root",
        F.concat("proof", "top").alias("__upper"),
    )
    lower = placed.groupBy("group", "block").applyInArrow(
        _subtrees(fanout, height, True),
        placed.drop("place", "size").withColumn("proof", F.lit(None).cast(PROOF)).schema,
    )
    same = F.col("group").eqNullSafe(F.col("__group")) & (F.col("block") == F.col("__block"))
    return lower.join(ends, same).select(
        *[F.col("row")[c].alias(c) for c in kept],
        "subroot",
        "root",
        F.concat("proof", "__upper").alias("proof"),
    )
