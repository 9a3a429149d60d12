"""Links between the members of groups of any size, without comparing all pairs of a large group.

A small group is compared in one task. A large one is cut into blocks in two independent ways, and each block is
compared by itself; members that both ways share tie the blocks together. What is linked by then needs no
comparison any more: only members outside a group's largest part are still held against all others. A large group
of texts that are truly alike therefore costs two or three readings of its rows, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.staging import stage


def links_within_groups(members: DataFrame, attach: Callable[[DataFrame], DataFrame],
                        compare: Callable[[pa.Table], pa.Table], block_rows: int, block_weight: int) -> DataFrame:
    """Links (a, b) that connect all members of a group that `compare` finds alike.

    `members` holds (group_id, member, weight), each member once in a group. `attach` adds to rows of (place, group_id,
    member, joined) what `compare` needs. `compare` gets all rows of some places and may leave out links between rows that are
    connected already, by its own links or by an equal `joined`. A block has about `block_rows` rows or `block_weight` weight.
    """
    def blocks(rows: Column, weight: Column) -> Column:
        return F.greatest(F.ceil(rows / block_rows), F.ceil(weight / block_weight), F.lit(1)).cast("int")

    def compared(placed: DataFrame) -> DataFrame:
        return attach(placed).groupBy("place").applyInArrow(compare, "a long, b long")

    sizes = members.groupBy("group_id").agg(blocks(F.count("*"), F.sum("weight")).alias("blocks"))
    sized = stage(members.join(sizes, "group_id"), "sized-groups")
    total, most = sized.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max("blocks"), F.lit(1))).first()
    packs = max(2 * total // block_weight, members.sparkSession.sparkContext.defaultParallelism)
    places = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("group_id"), F.lit(packs)))).otherwise(F.array(*[
        F.xxhash64("group_id", F.lit(way), F.pmod(F.xxhash64("member", F.lit(way)), F.col("blocks"))) for way in (1, 2)]))
    links = compared(sized.select(F.explode(places).alias("place"), "group_id", "member", F.col("member").alias("joined")))
    if most == 1:
        return links

    links = stage(links, "links-in-blocks")
    reached = connected_components(links, "a", "b").toDF("member", "reached")
    large = stage(sized.where("blocks > 1").join(reached, "member", "left").select(
        "group_id", "member", "weight", F.coalesce("reached", "member").alias("joined")), "large-groups")
    parts = large.groupBy("group_id", "joined").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    split = parts.groupBy("group_id").agg(F.max(F.struct("n", "weight", "joined")).alias("main"), F.sum("n").alias("n"),
                                          F.sum("weight").alias("weight")).where("n > main.n")
    split = split.select("group_id", F.col("main.joined").alias("main"), blocks(F.col("main.n"), F.col("main.weight")).alias("main_blocks"),
                         blocks(F.col("n") - F.col("main.n"), F.col("weight") - F.col("main.weight")).alias("rest_blocks"))

    # A block of the largest part meets every block of the rest, and the blocks of the rest meet each other.
    in_main = F.col("joined") == F.col("main")
    block = F.pmod(F.xxhash64("member"), F.when(in_main, F.col("main_blocks")).otherwise(F.col("rest_blocks"))).cast("int")

    def cells(count: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), cell)

    with_main = F.when(in_main, cells("rest_blocks", lambda k: F.xxhash64("group_id", F.lit("main"), block, k))).otherwise(
        cells("main_blocks", lambda k: F.xxhash64("group_id", F.lit("main"), k, block)))
    with_rest = F.when(in_main | (F.col("rest_blocks") == 1), F.array().cast("array<long>")).otherwise(F.array_distinct(
        cells("rest_blocks", lambda k: F.when(k != block, F.xxhash64(
            "group_id", F.lit("rest"), F.least(k, block), F.greatest(k, block))))))
    placed = large.join(split, "group_id").select(
        F.explode(F.array_compact(F.concat(with_main, with_rest))).alias("place"), "group_id", "member", "joined")
    return links.union(compared(placed))
