"""Near-duplicate groups: a similarity join on shingle sets that filters by many token orders at once.

A global order of all shingles gives every text a first shingle, and two similar texts often share it.
One order alone lets through many pairs that only share a common passage. Here a pair becomes a
candidate when it shares the first shingle under ORDERS_PER_KEY different orders at the same time, for
any of KEYS such combinations, and also agrees under enough of all orders. Such pairs tie texts into clusters,
and only inside a cluster are whole sets compared. A pair at the similarity threshold is missed with a
probability below 1e-7.

Defined cases: null texts and texts without words have an empty set and link with nothing; a text of
fewer words than a shingle is one shingle; equal texts, repeated rows and repeated ids share one set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.group_links import links_within_groups
from adpulse.llm.key_filter import key_bits, only_matching
from adpulse.llm.staging import read_corpus, stage
from adpulse.llm.text_arrays import distinct_per_text, find_words, hash_spans, mix, text_shingles, utf8_runs

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
KEYS, ORDERS_PER_KEY = 60, 4
ORDERS = KEYS * ORDERS_PER_KEY
#: Orders a pair must agree under before its sets are compared: six standard deviations under the threshold.
AGREEING_ORDERS = int(ORDERS * 0.58)
#: Candidates are compared in blocks of about this many texts or shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 2_000_000
#: Texts that share a key are held against each other in blocks of this many, by one byte for each order.
BLOCK_KEYS = 4_000

#: An odd multiplier permutes 32-bit hashes, so each one is another order of all shingles.
_ORDER = (mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, row after the last, distinct shingles, bounds of each text's shingles)."""
    for first, last, data, offsets in utf8_runs(texts):
        starts, ends, before = find_words(data, offsets, "space")
        tokens, owner = distinct_per_text(*text_shingles(hash_spans(data, starts, ends), before, SHINGLE_WORDS))
        yield first, last, tokens, np.searchsorted(owner, np.arange(last - first + 1))


def first_shingles(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The first shingle of each (non-empty) text under every order: one row per text."""
    small = (tokens >> np.uint64(8)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(small * a, bounds[:-1]) for a in _ORDER], axis=1)


def set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each (non-empty) shingle set."""
    return mix(np.add.reduceat(mix(tokens), bounds[:-1]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, tokens, bounds in shingle_sets(batch["text"]):
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            ids, keys = np.zeros(last - first, np.int64), np.zeros((len(full), KEYS), np.int64)
            orders = np.zeros((last - first, ORDERS), np.uint8)
            if len(full):
                own = np.append(bounds[full], bounds[-1])
                ids[full] = set_ids(tokens, own)
                firsts = first_shingles(tokens, own)
                orders[full] = firsts & np.uint32(0xFF)
                firsts = firsts.astype(np.uint64).reshape(len(full), KEYS, ORDERS_PER_KEY)
                value = np.arange(KEYS, dtype=np.uint64)[None, :].repeat(len(full), 0)
                for k in range(ORDERS_PER_KEY):
                    value = mix(value + firsts[:, :, k])
                keys = value.view(np.int64)
            lengths = np.where(n > 0, KEYS, 0)
            yield pa.record_batch({
                "doc_id": batch["doc_id"][first:last], "row_key": batch["row_key"][first:last],
                "n_shingles": pa.array(n.astype(np.int64)), "set_id": pa.array(ids, mask=n == 0),
                "orders": pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(ORDERS), last - first, [None, pa.py_buffer(orders)]).cast(pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()).astype(np.int32)),
                                                 pa.array(keys.ravel()))})


def _link_table(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _agreeing(table: pa.Table) -> pa.Table:
    """Links that connect the texts of each group that agree under enough orders."""
    table = table.sort_by("group_id")
    groups, ids, joined = (table[c].to_numpy() for c in ("group_id", "member", "joined"))
    orders = np.frombuffer(b"".join(table["orders"].to_pylist()), np.uint8).reshape(-1, ORDERS)
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
    found: list[tuple[int, int]] = []
    for start, end in zip(edges, edges[1:]):
        part, own, rows = joined[start:end].copy(), ids[start:end], orders[start:end]
        for i in range(end - start - 1):
            rest = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
            if not len(rest):
                continue
            same = np.count_nonzero(rows[rest] == rows[i], axis=1) >= AGREEING_ORDERS
            for j in rest[same]:
                if part[j] != part[i]:
                    part[part == part[j]] = part[i]
                    found.append((int(own[i]), int(own[j])))
    return _link_table(found)


def _similar(table: pa.Table) -> pa.Table:
    """Links that connect the similar texts of one block; texts already connected aren't compared again."""
    clusters, ids, counts, sets, firsts, joined = [], [], [], [], [], []
    for first, last, tokens, bounds in shingle_sets(table["text"]):
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        if not len(full):
            continue
        own = np.append(bounds[full], bounds[-1])
        clusters.append(table["group_id"].to_numpy()[first:last][full])
        joined.append(table["joined"].to_numpy()[first:last][full])
        ids.append(set_ids(tokens, own))
        counts.append(n[full])
        sets += np.split(tokens, own[1:-1])
        firsts.append(first_shingles(tokens, own))
    found: list[tuple[int, int]] = []
    if sets:
        clusters, ids, counts, firsts, joined = map(np.concatenate, (clusters, ids, counts, firsts, joined))
        _, once = np.unique(ids, return_index=True)
        order = once[np.lexsort((ids[once], clusters[once]))]
        edges = np.flatnonzero(np.diff(clusters[order])) + 1
        for members in np.split(order, edges):
            found += _link_cluster(members, ids, counts, sets, firsts, joined[members])
    return _link_table(found)


def _link_cluster(members: np.ndarray, ids: np.ndarray, counts: np.ndarray, sets: list[np.ndarray],
                  firsts: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links among the texts of one cluster: each text is held against all behind it at once.

    `group` names the connected group of each member so far.
    """
    sizes, own = counts[members], ids[members]
    orders = np.ascontiguousarray((firsts[members] & np.uint32(0xFFFF)).astype(np.uint16).T)
    vocabulary, tokens = np.unique(np.concatenate([sets[k] for k in members]), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(vocabulary), np.uint8)
    found = []
    for i in range(len(members) - 1):
        small, large = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
        rest = (group[i + 1:] != group[i]) & (100 * small >= SIMILAR_PERCENT * large)
        if not rest.any():
            continue
        rest &= (orders[:, i + 1:] == orders[:, i:i + 1]).sum(axis=0, dtype=np.uint8) >= AGREEING_ORDERS
        rest = np.flatnonzero(rest) + i + 1
        if not len(rest):
            continue
        mine = tokens[ends[i] - sizes[i]:ends[i]]
        marked[mine] = 1
        if len(rest) * 4 > len(members) - i:
            reach = tokens[ends[i]:]
            both = np.add.reduceat(marked[reach], ends[i:-1] - ends[i], dtype=np.int64)[rest - i - 1]
        else:
            both = np.array([np.count_nonzero(marked[tokens[ends[j] - sizes[j]:ends[j]]]) for j in rest])
        marked[mine] = 0
        for j in rest[100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - both)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(own[i]), int(own[j])))
    return found


def _candidate_clusters(with_words: DataFrame) -> DataFrame:
    """(set_id, cluster) of the sets tied together by pairs that share a key and agree under enough orders."""
    keys = with_words.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    sharing = stage(keys.join(shared.select("key"), "key").distinct(), "shared-keys")

    # Texts that are alike share many keys, mostly with the same others: each such company is looked at once.
    company = sharing.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("first"), F.max("set_id").alias("last"),
                                         F.bit_xor(F.xxhash64("set_id")).alias("all"))
    company = company.groupBy("n", "first", "last", "all").agg(F.min("key").alias("key")).select("key")
    members = sharing.join(company, "key").select(
        F.col("key").alias("group_id"), F.col("set_id").alias("member"), F.lit(1).cast("long").alias("weight"))
    orders = only_matching(with_words.select("set_id", "orders"), "set_id", key_bits(sharing, "set_id"))
    orders = stage(orders.groupBy("set_id").agg(F.min("orders").alias("orders")), "set-orders")
    links = links_within_groups(members, lambda placed: placed.join(orders, placed["member"] == orders["set_id"]).drop("set_id"),
                                _agreeing, BLOCK_KEYS, BLOCK_KEYS)
    return connected_components(links, "a", "b").toDF("set_id", "cluster")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; component_id is the smallest id its links reach.

    row_key names the row by its id and text, first_key the first row of its group.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    described = stage(keyed.mapInArrow(
        _describe, "doc_id long, row_key long, n_shingles long, set_id long, orders binary, keys array<long>"), "shingle-sets")
    with_words = described.where("set_id is not null")
    clusters = _candidate_clusters(with_words)

    # One representative row per distinct set, and the texts of those that have candidates.
    sets = with_words.groupBy("set_id").agg(F.min(F.struct("doc_id", "row_key")).alias("row"),
                                            F.min("n_shingles").alias("n_shingles"))
    clustered = stage(sets.join(clusters, "set_id").select(
        F.col("cluster").alias("group_id"), F.col("set_id").alias("member"), F.col("n_shingles").alias("weight"), "row.row_key"),
        "candidate-sets")
    texts = only_matching(keyed.select("row_key", "text"), "row_key", key_bits(clustered, "row_key"))

    def with_texts(placed: DataFrame) -> DataFrame:
        rows = placed.join(clustered.select("member", "row_key"), "member")
        return texts.join(rows, "row_key").select("place", "group_id", "joined", "text")

    links = links_within_groups(clustered.drop("row_key"), with_texts, _similar, BLOCK_TEXTS, BLOCK_SHINGLES)
    groups = connected_components(links, "a", "b").toDF("set_id", "component")

    found = sets.join(groups, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"), "row")
    first = found.groupBy("component").agg(F.min("row").alias("first"))
    named = found.join(first, "component").select("set_id", "first")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "row_key",
        F.coalesce("first.row_key", "row_key").alias("first_key"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, once.

    Texts without words have no near copies and stay; of rows that are equal in id and text one stays.
    """
    kept = near_duplicate_groups(documents).where("row_key = first_key").select("row_key").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))  # any columns may be inside
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def corpus_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_corpus(spark, folder)).select("doc_id", "n_shingles", "component_id")
