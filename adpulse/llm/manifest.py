"""Merkle manifest of a dataset: a digest for every row, one root for all, and a proof that ties each row to the root.

The rows of a group are the leaves of its tree, and the tops of the groups' trees are the leaves of one tree above them.
Up to FAN_OUT neighbours become one node, level by level, until one is left.

A proof is what stands beside a row's digest on each level. Proofs come from pointer jumping: every node first holds the
segment of siblings towards its parent; then each round joins the nodes with themselves, so that a segment is continued by
that of the node where it ends, and reaches twice as far. The leaves, seven eighths of all nodes, jump once: their parents'
segments are complete by then.

No text is moved: rows enter with their digests. Rows are numbered by their place in sorted partitions, so a group may hold
most of the table.

Defined cases: a null group is a group of its own and comes first; null values have their own form in digests; rows that
are equal in the order given stand in order of their digests; a group of one row has that row's digest on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.staging import stage

FAN_OUT = 8
_PART_BITS = 33  # monotonically_increasing_id holds the partition above these


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each with its length in bytes in front, so that no two rows run together alike."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest gives together with its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the row to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, rank, digest, row) with their place in the tree from 0 and the tree's size."""
    order = ["tree", "rank", "digest"]
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    rows = stage(sorted_rows.drop("rank").withColumn("part", F.shiftright("id", _PART_BITS)), "leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                               F.sum("n").over(tree).alias("size")), "leaf-counts")
    return rows.join(parts, ["tree", "part"]).select("tree", (F.col("id") + F.col("shift")).alias("at"), "size", "digest", "row")


def _gather(nodes: DataFrame, *carried: str) -> DataFrame:
    """Neighbours as the members of one node above them; a tree's only node stays as it is."""
    runs = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(
        F.max("size").alias("below"), F.sort_array(F.collect_list(F.struct("at", "digest", *carried))).alias("members"))
    joined = F.array_join("members.digest", "")
    return runs.select("tree", "at", F.ceil(F.col("below") / FAN_OUT).alias("size"), "members", (F.col("below") > 1).alias("joined"),
                       F.when(F.col("below") > 1, F.sha2(joined, 256)).otherwise(joined).alias("digest"))


def _beside(place: Column) -> Column:
    """The digests on both sides of the member at a place (from 0), as one step of a proof."""
    digests = F.col("members.digest")
    return F.struct(F.array_join(F.slice(digests, 1, place), "").alias("left"),
                    F.array_join(F.slice(digests, place + 2, FAN_OUT), "").alias("right"))


def _links(levels: list[DataFrame]) -> DataFrame:
    """Every node below a top: (tree, level, at, proof, up_level, up_at), with its proof as far as its parent."""
    found = None
    for level, runs in enumerate(levels[1:], 2):
        links = runs.select("tree", F.lit(level - 1).alias("level"), F.posexplode("members").alias("place", "member"), "members",
                            F.lit(level).alias("up_level"), F.col("at").alias("up_at"), "depth")
        links = links.select("tree", "level", F.col("member.at").alias("at"), F.array(_beside(F.col("place"))).alias("proof"),
                             "up_level", "up_at", "depth")
        found = links if found is None else found.unionByName(links)
    return found


def _jump_to_top(links: DataFrame, depth: int) -> DataFrame:
    """The same nodes with proofs that reach the top of their tree."""
    distance = 1
    while distance < depth - 1:
        # What a segment ends at lies at least this far above the lowest nodes.
        ahead = links.where(F.col("level") > distance).select(
            "tree", F.col("level").alias("up_level"), F.col("at").alias("up_at"), F.col("proof").alias("more"),
            F.col("up_level").alias("next_level"), F.col("up_at").alias("next_at"))
        going = links.where("up_level < depth").join(ahead, ["tree", "up_level", "up_at"]).select(
            "tree", "level", "at", F.concat("proof", "more").alias("proof"), F.col("next_level").alias("up_level"),
            F.col("next_at").alias("up_at"), "depth")
        links = stage(links.where("up_level = depth").unionByName(going), "proof-segments")
        distance *= 2
    return links


def _forest(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of leaves (tree, members, joined, proof above them), and the top digest of every tree."""
    depth_of = F.length(F.conv((F.col("size") - 1).cast("string"), 10, FAN_OUT))  # digits of the last leaf's place
    numbered = _numbered(leaves)
    depths = numbered.groupBy("tree").agg(F.max(depth_of).alias("depth"))
    depths = stage(depths, "tree-depths")
    deepest = depths.agg(F.max("depth")).first()[0] or 1
    levels = [stage(_gather(numbered, "row"), "leaf-runs")]
    while len(levels) < deepest:
        above = _gather(levels[-1].where("size > 1"))
        levels.append(stage(above.join(depths, "tree"), "runs"))
    tops = levels[0].where("size = 1").select("tree", "digest")
    for runs in levels[1:]:
        tops = tops.unionByName(runs.where("size = 1").select("tree", "digest"))
    runs = levels[0]
    if deepest == 1:
        return runs.withColumn("proof", F.array().cast("array<struct<left:string,right:string>>")), tops
    above = _jump_to_top(stage(_links(levels), "proof-segments"), deepest).where("level = 1").select("tree", "at", "proof")
    return runs.join(above, ["tree", "at"], "left").withColumn("proof", F.coalesce("proof", F.array())), tops


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The rows with three more columns: subroot (of their group), root (of all) and proof.

    Within a group, rows stand in ascending order of a column, nulls first. proof has one (left, right) pair for each
    level: the digests, as hexadecimal text, that stand before and after the row's own or the node made from it.
    They take the place of columns that already have these names.
    """
    rows = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    runs, subroots = _forest(leaves)
    groups, tops = _forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("row")))
    root = tops.first()
    groups = stage(_with_proof(groups).select("row.tree", F.col("digest").alias("subroot"), F.col("proof").alias("above")), "group-proofs")
    return _with_proof(runs).join(groups, "tree").select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).alias("root"), F.concat("proof", "above").alias("proof"))


def _with_proof(runs: DataFrame) -> DataFrame:
    """The leaves of runs, each with the way from it to the top of its tree."""
    rows = runs.select("tree", "members", "joined", F.col("proof").alias("above"), F.posexplode("members").alias("place", "member"))
    own = F.when(F.col("joined"), F.array(_beside(F.col("place")))).otherwise(F.array())
    return rows.select("tree", "member.row", "member.digest", F.concat(own, "above").alias("proof"))
