"""A Merkle tree over a documents table, with proofs and versions of amended rows.

Every row is a leaf, every language a tree of its own, and the trees' roots, in
the order of the languages, form the tree above them.  A node is the SHA-256 of
its children's digests; two neighbours share a parent, and the last one of an odd
level has a parent to itself.

Trees are built in tiers of aligned blocks: one task folds at most ``2**LEVELS``
neighbouring nodes into the block's root, and the roots are the nodes of the next
tier, so no task ever sees a whole tree.  On the way back each block learns the
siblings that lead from its root to the top.

An amended leaf makes a new version of the tree.  The version copies only the
leaf's ancestors: first those within its block, then, with the siblings that
came down from above, those over it.  All other nodes are shared.

Rows are ordered by id, nulls first, rows with one id by their digest; so
repeated rows are neighbours.  A null column is hashed as ``-``.  Columns other
than those of ``FIELDS`` are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.operators.ranking import weight_before

from . import staging

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10

_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_NODE = "tree bigint, at bigint, digest string, size bigint"
_WAY = "tree bigint, at bigint, subroot string, steps array<struct<left:string,right:string>>"
_LEAF = "doc_id bigint, leaf string, siblings array<string>, subroot string, folded_root string, version array<string>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(digests: str) -> str:
    return sha256(digests.encode("ascii")).hexdigest()


def _levels(block: pa.Table) -> list[list[str]]:
    """The nodes of a block, sorted by place, and the levels above them."""
    levels = [block["digest"].to_pylist()]
    for _ in range(block["height"][0].as_py()):
        below = levels[-1]
        levels.append([_parent("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "digest": _levels(block)[-1], "size": block["blocks"][:1]})


def _ways_up(block: pa.Table, above: pa.Table) -> list[list[dict]]:
    """For each node of a block what stands left and right of it and its ancestors, up to the top."""
    levels, rest = _levels(block), above["steps"][0].as_py()
    ways = []
    for at in range(block.num_rows):
        way = []
        for level in levels[:-1]:
            other = at ^ 1
            node = level[other] if other < len(level) else ""
            way.append({"left": node, "right": ""} if other < at else {"left": "", "right": node})
            at >>= 1
        ways.append(way + rest)
    return ways


def _lead_down(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    subroots = above["subroot"][0].as_py()
    return pa.table({"tree": block["tree"], "at": block["at"], "subroot": pa.array([subroots] * block.num_rows, pa.string()),
                     "steps": pa.array(_ways_up(block, above), _STEPS)})


def _copy_path(node: str, way: list[dict]) -> list[str]:
    """A version's own nodes: a leaf and its ancestors; everything beside them is shared."""
    path = [node]
    for step in way:
        path.append(_parent(step["left"] + path[-1] + step["right"]))
    return path


def _versions(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    ways, leaves, amended = _ways_up(block, above), block["digest"].to_pylist(), block["amended"].to_pylist()
    paths = [_copy_path(new or leaf, way) for leaf, new, way in zip(leaves, amended, ways)]
    siblings = [[x for step in way for x in (step["left"], step["right"]) if x] for way in ways]
    return pa.table({
        "doc_id": block["doc_id"], "leaf": block["digest"], "siblings": pa.array(siblings, pa.list_(pa.string())),
        "subroot": pa.array([above["subroot"][0].as_py()] * len(leaves), pa.string()),
        "folded_root": [path[-1] for path in paths],
        "version": pa.array([path if new else None for path, new in zip(paths, amended)], pa.list_(pa.string()))})


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes with their block and its height: ``levels``, or up to the root of a tree that fits in one block."""
    bits = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    return nodes.withColumns({"height": F.least(bits, F.lit(levels)), "block": F.shiftright("at", levels),
                              "blocks": F.shiftright(F.col("size") - 1, levels) + 1})


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes, their blocks' roots, and so on up to one root for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        roots = _blocks(tiers[-1].select("tree", "at", "digest", "size"), levels) \
            .groupBy("tree", "block").applyInArrow(_block_root, _NODE)
        tiers.append(staging.stored(roots, "merkle-nodes"))
    return tiers


def _down(tiers: list[DataFrame], ways: DataFrame, levels: int, last, schema: str) -> DataFrame:
    """Take the ways from the trees' roots down to the nodes of the lowest tier."""
    for tier, function, columns in [*((t, _lead_down, _WAY) for t in reversed(tiers[1:-1])), (tiers[0], last, schema)]:
        ways = _blocks(tier, levels).groupBy("tree", "block").cogroup(ways.groupBy("tree", "at")).applyInArrow(function, columns)
    return ways


def _leaves(docs: DataFrame, amended: dict[str, Column], where: Column) -> DataFrame:
    """One row per leaf with its tree (numbered in the order of the languages), place and digests."""
    changed = [amended.get(name, F.col(name)) for name in FIELDS]
    rows = staging.stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "lang", row_digest([F.col(name) for name in FIELDS]).alias("digest"),
        F.when(where, row_digest(changed)).alias("amended")), "merkle-leaves")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]
    placed = staging.stored(weight_before(rows, order), "merkle-places")
    trees = placed.groupBy(F.col("lang").alias("_lang")).agg(F.min("before").alias("tree"), F.count("*").alias("size"))
    return placed.join(trees, placed["lang"].eqNullSafe(trees["_lang"])) \
        .select("doc_id", "digest", "amended", "tree", (F.col("before") - F.col("tree")).alias("at"), "size")


def manifest(docs: DataFrame, amended: dict[str, Column] | None = None, where: Column | None = None,
             levels: int = LEVELS) -> DataFrame:
    """Per row its leaf, the siblings that prove it, the roots, and the version of the tree that its amendment makes.

    ``amended`` gives new values of columns for the rows that meet ``where``.
    ``folded_root`` follows from the row as amended and the siblings as they were;
    ``version`` lists the copied nodes, from the new leaf to the new root, and is
    null for rows that stay.
    """
    leaves = staging.stored(_leaves(docs, amended or {}, F.lit(False) if where is None else where), "merkle-tree")
    trees = _tiers(leaves, levels)
    roots = trees[-1].select("tree", "digest")
    top = weight_before(roots, [F.col("tree").asc()]).select(
        F.lit(0).cast("bigint").alias("tree"), F.col("before").alias("at"), "digest", F.lit(roots.count()).cast("bigint").alias("size"),
        F.col("tree").alias("below"))
    top = staging.stored(top, "merkle-top")
    upper = _tiers(top, levels)
    root = upper[-1].select("digest").first()
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    ways = upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), no_steps.alias("steps"))
    if len(upper) > 1:
        ways = _down(upper, ways, levels, _lead_down, _WAY)
    ways = ways.select("at", "steps").join(top.select("at", "below", "digest"), "at") \
        .select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("digest").alias("subroot"), "steps")
    return _down(trees, ways, levels, _versions, _LEAF).withColumn("root", F.lit(root[0] if root else None))
