"""Token sequences of a fixed length, filled with whole documents as tightly as best-fit packing can.

Documents become token ids with an end id. Only those longer than a sequence are cut, into full pieces with the rest in
front. Every partition packs its pieces by itself, the longest first and each where it leaves the least room. Sequences
that are nearly full are done then. The others move up a tree of partitions: at each node what came up from below is
packed again, with a sequence and all in it as one item.

What moves up is bounded. Of the sequences of one node, any two hold more than one sequence together, so at most one is
half full or less. Only such a one can move into another node's sequence, and there is one for each partition at most, so
no node ever has to offer more places than there are partitions.

Defined cases: a null text counts as empty and holds only the end id; repeated rows and ids are packed like all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus, stage
from adpulse.llm.text_arrays import utf8_runs
from adpulse.llm.token_ids import END_ID, RUN_BYTES, encoder, vocabulary_path

SEQUENCE_TOKENS = 1024
#: Partitions whose sequences meet at one node of the tree.
FAN_IN = 8
#: A sequence with less room than this part of its length is done.
LEAST_ROOM = 1 / 64
#: Every node may hand on so many sequences, even where fewer partitions would do with less.
LEAST_PLACES = 256

#: Keys of pieces and sequences hold their partition above so many bits.
_NODE_BITS = 33

_PIECES = "piece_key long, doc_id long, piece int, start long, length long, ids binary"
_PLACES = "piece_key long, sequence_id long, offset long"
_OPEN = "origin long, sequence_id long, shift long, length long, node long, done boolean"


def _cut_texts(path: str, end_id: int, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, key = encoder(path), TaskContext.get().partitionId() << _NODE_BITS
        for batch in batches:
            texts, special = encode.set_apart(batch["text"])
            for first, last, data, offsets in utf8_runs(texts, RUN_BYTES):
                ids, counts = encode.ids(data, offsets)
                keys, rows, pieces, starts, lengths, values = [], [], [], [], [], []
                for k, own in enumerate(np.split(ids, np.cumsum(counts)[:-1]), first):
                    own = np.append(special.get(k, own), np.uint32(end_id)).astype("<u4")
                    bounds = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        keys.append(key), rows.append(k), pieces.append(piece), starts.append(a), lengths.append(b - a)
                        values.append(own[a:b].tobytes())
                        key += 1
                yield pa.record_batch({
                    "piece_key": pa.array(keys, pa.int64()), "doc_id": batch["doc_id"].take(pa.array(rows)),
                    "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()), "ids": pa.array(values, pa.binary())})
    return run


def cut_documents(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every text as pieces of at most size ids: (piece_key, doc_id, piece, start, length, ids), written once.

    ids holds little-endian 32-bit numbers; start counts the document's ids before the piece.
    """
    return stage(documents.select("doc_id", "text").mapInArrow(_cut_texts(vocabulary, end_id, size), _PIECES), "pieces")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and how full each bin is. The longest items go first, each where least room is left."""
    bins, offsets, full = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin has room r
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            into, room = len(full), size
            full.append(0)
        bins[item], offsets[item] = into, size - room
        room -= length
        full[into] = size - room
        if room:
            with_room[room].append(into)
            rooms |= 1 << room
    return bins, offsets, np.array(full, np.int64)


def _unfinished(full: np.ndarray, size: int, places: int) -> np.ndarray:
    """The bins that go up the tree: those with enough room, the emptiest ones if there are more than places."""
    order = np.argsort(full, kind="stable")[:places]
    return order[full[order] <= size - max(1, int(size * LEAST_ROOM))]


def _pack_partition(size: int, partitions: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["piece_key"].to_numpy(), b["length"].to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        keys, lengths = (np.concatenate(p) for p in zip(*parts))
        node = TaskContext.get().partitionId()
        bins, offsets, full = best_fit(lengths, size)
        open_bins = np.zeros(len(full), bool)
        open_bins[_unfinished(full, size, partitions)] = True
        yield pa.record_batch({
            "piece_key": keys, "sequence_id": (node << _NODE_BITS) + bins, "offset": offsets, "full": full[bins], "open": open_bins[bins]})
    return run


def _pack_node(size: int, partitions: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        ids, of_row = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        lengths = np.zeros(len(ids), np.int64)
        np.add.at(lengths, of_row, table["length"].to_numpy())
        bins, offsets, full = best_fit(lengths, size)
        names = np.zeros(len(full), np.int64)
        names[bins[::-1]] = ids[::-1]  # a bin is named after its first sequence
        done = np.ones(len(full), bool)
        done[_unfinished(full, size, partitions)] = False
        return pa.table({
            "origin": table["origin"], "sequence_id": names[bins][of_row], "shift": table["shift"].to_numpy() + offsets[of_row],
            "length": table["length"], "node": table["node"].to_numpy() // FAN_IN, "done": done[bins][of_row]})
    return run


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece: (piece_key, sequence_id, offset). Reads piece_key and length, which is at most size."""
    # Partitions grow in number and in size with the pieces: more of them cost tasks, larger ones pack tighter.
    partitions = isqrt(pieces.count()) // 64 + 1
    most_open = max(partitions, LEAST_PLACES)
    places = stage(pieces.select("piece_key", "length").repartition(partitions, "piece_key").mapInArrow(
        _pack_partition(size, most_open), _PLACES + ", full long, open boolean"), "local-places")
    node = F.shiftright("sequence_id", _NODE_BITS)
    rising = places.where("open").groupBy("sequence_id").agg(F.max("full").alias("length")).select(
        F.col("sequence_id").alias("origin"), "sequence_id", F.lit(0).cast("long").alias("shift"), "length",
        F.floor(node / FAN_IN).alias("node"), F.lit(False).alias("done"))
    nodes = 1 + (places.agg(F.max(node)).first()[0] or 0)
    moved = rising.limit(0)
    while nodes > 1:
        rising = stage(rising.groupBy("node").applyInArrow(_pack_node(size, most_open), _OPEN), "open-sequences")
        moved = moved.unionByName(rising.where("done"))
        rising, nodes = rising.where("not done"), -(-nodes // FAN_IN)
    moved = moved.unionByName(rising).select("origin", F.col("sequence_id").alias("into"), "shift")
    return places.join(moved, F.col("sequence_id") == F.col("origin"), "left").select(
        "piece_key", F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_sequences(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents with their places: (doc_id, piece, start, length, ids, sequence_id, offset)."""
    pieces = cut_documents(documents, vocabulary, size, end_id)
    return pieces.join(pack_pieces(pieces, size), "piece_key").drop("piece_key")


def corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table in sequences, with a checksum in place of each piece's ids."""
    pieces = cut_documents(read_corpus(spark, folder), vocabulary_path())
    described = pieces.select("piece_key", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return described.join(pack_pieces(pieces), "piece_key").drop("piece_key")
