"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves in the order of a key, a tree for each value of a group column
and one tree over these.  Conditional aggregates spread the children of each
parent into one column a slot: all columns together give the parent's digest,
and all but one give the siblings of the child in that slot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
SLOTS = [f"slot_{k}" for k in range(FANOUT)]


def digest(*parts: Column) -> Column:
    """SHA-256 of all parts, one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str) -> Column:
    """The digest of a row: each value with its length in bytes before it, null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its ``proof``; a changed leaf gives another one."""
    return F.aggregate(proof, leaf, lambda own, level: digest(level["left"], own, level["right"]))


def number_rows(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``at``, each row's place from 0 on in its ``tree`` by ``order``, and ``n``, the tree's number of rows.

    Spark sorts the rows into ranges; only the size of each range is summed up,
    so a tree with most of the rows takes many tasks.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranges.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33).alias("_part")
    sizes = ranged.groupBy(tree, part).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(tree)
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    starts = sizes.select(tree, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("n"))
    return (ranged.withColumn("_part", part).join(starts, [tree, "_part"])
            .withColumn("at", F.col("_row") + F.col("_shift")).select(*rows.columns, "at", "n"))


def joined(slots: list[str]) -> Column:
    """The digests in these slots, one after another; an empty slot has none."""
    return F.concat_ws("", *[F.col(s)["digest"] for s in slots])


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every level of parents above ``nodes`` (tree, at, n, node), and the ``tree, root`` of each tree.

    ``node`` is a struct with a ``digest``.
    """
    most, levels, roots = nodes.agg(F.max("n")).first()[0] or 0, [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree", F.col("node.digest").alias("root")))
        if most <= 1:
            return levels, reduce(DataFrame.union, roots)
        slots = [F.any_value(F.when(F.col("at") % FANOUT == k, F.col("node")), F.lit(True)).alias(s) for k, s in enumerate(SLOTS)]
        parents = nodes.where("n > 1").groupBy("tree", F.shiftright("at", FANOUT_BITS).alias("at")).agg(
            F.ceil(F.first("n") / FANOUT).alias("n"), *slots)
        levels.append(stored(parents.withColumn("node", F.struct(F.sha2(joined(SLOTS), 256).alias("digest")))))
        nodes, most = levels[-1].select("tree", "at", "n", "node"), -(-most // FANOUT)


def prove(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, node, proof`` of all ``nodes``: for each level from the node to its tree's root,
    the siblings' digests to the ``left`` and to the ``right``."""
    none = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for level in reversed(levels):  # a root has nothing above it
        known = level.withColumn("proof", none) if above is None else level.join(
            above.select("tree", "at", "proof"), ["tree", "at"], "left").withColumn("proof", F.coalesce("proof", none))
        children = [F.struct(
            (F.col("at") * FANOUT + k).alias("at"), F.col(s).alias("node"),
            F.concat(F.array(F.struct(joined(SLOTS[:k]).alias("left"), joined(SLOTS[k + 1:]).alias("right"))), "proof").alias("proof"))
            for k, s in enumerate(SLOTS)]
        above = known.select("tree", F.inline(F.filter(F.array(*children), lambda c: c["node"].isNotNull())))
    single = nodes.where("n = 1").select("tree", "node", none.alias("proof"))
    return single if above is None else above.select("tree", "node", "proof").union(single)


def build_manifest(docs: DataFrame, columns: list[str], group: str = "lang", key: str = "doc_id",
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """The digest of each row and the proof that it belongs to the dataset.

    A leaf is the digest of the row's ``columns``.  In each ``group`` the leaves
    stand by ``key``; every eight in a row have the digest of their digests as
    parent, the last ones too if they are fewer, until one node is left.  These
    group roots, by group, make the last tree.  Returns ``key``, the
    ``carried`` columns and

    * ``leaf``, ``subroot`` and ``root``: digests of the row, its group and all
    * ``proof``: for each level, the siblings to the ``left`` and ``right``; see :func:`fold`

    Null is a group of its own, before all others.  Rows of one key stand by
    their digest, so repeated rows and any order of the input give the same
    root.  An empty table has no rows and no root.
    """
    rows = docs.select(F.struct(F.col(group).alias("group")).alias("tree"), key, *carried, row_digest(*columns).alias("digest"))
    leaves = stored(number_rows(stored(rows), "tree", key, "digest").select(
        "tree", "at", "n", F.struct("digest", key, *carried).alias("node")))
    levels, roots = grow(leaves)
    whole = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"),
                         F.struct(F.col("root").alias("digest"), F.col("tree").alias("group")).alias("node"))
    groups = stored(number_rows(whole, "tree", "group").select("tree", "at", "n", "node"))
    tops = prove(groups, grow(groups)[0]).select(
        F.col("node.group").alias("tree"), F.col("node.digest").alias("subroot"), F.col("proof").alias("top"),
        fold(F.col("node.digest"), F.col("proof")).alias("root"))
    return prove(leaves, levels).join(tops, "tree").select(
        *[F.col(f"node.{c}") for c in (key, *carried)], F.col("node.digest").alias("leaf"), "subroot", "root",
        F.concat("proof", "top").alias("proof"))


def verify_received(docs: DataFrame, columns: list[str], received: dict[str, str], group: str = "lang",
                    key: str = "doc_id") -> DataFrame:
    """Check rows as they were received against the manifest of the originals.

    ``received`` maps a column to the one that holds its value as received;
    other columns count as unchanged.  Adds ``folded_root``, the root that
    follows from the received row and the original proof, and ``verified``,
    whether it is the right one, to the columns of :func:`build_manifest`.
    """
    found = docs.withColumn("found", row_digest(*[received.get(c, c) for c in columns]))
    proven = build_manifest(found, columns, group, key, carried=("found",))
    folded = proven.withColumn("folded_root", fold(F.col("found"), F.col("proof"))).drop("found")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
