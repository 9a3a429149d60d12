"""Connected components of an edge table, by local contraction and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.staging import stage


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by one link from each node to the smallest it reaches there."""
    parts = [(b["high"].to_numpy(), b["low"].to_numpy()) for b in batches if len(b)]
    if not parts:
        return
    high, low = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    nodes, place = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = place[:len(high)], place[len(high):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(root)))
    yield pa.record_batch({"high": pa.array(nodes[moved]), "low": pa.array(nodes[root[moved]])})


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; component is the smallest node it reaches.

    Each round brings a node's links together, contracts every partition by itself, and lets nodes skip to the
    node that theirs points to. It ends when all nodes point straight at their smallest. Rounds are written to
    the shared folder; only two numbers per round reach the driver. Links of a node to itself or to null are
    dropped.
    """
    schema = "high long, low long"
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a) != F.col(b))
    links = links.mapInArrow(_contract, schema)
    before = None
    while True:
        links = stage(links.repartition("high").mapInArrow(_contract, schema), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        parents = links.select(F.col("high").alias("low"), F.col("low").alias("parent"))
        links = links.join(parents, "low", "left").select("high", F.coalesce("parent", "low").alias("low"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
