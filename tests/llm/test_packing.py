"""Packed sequences: nothing lost, nothing overlaps, and hardly more sequences than there must be."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import packing
from adpulse.llm.token_ids import vocabulary_path


def packed_tightly(places, lengths, size):
    """Whether every sequence is filled from its start without gaps; returns the number of sequences."""
    sequences = {}
    for row in places:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], lengths[row["piece_key"]]))
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_documents_come_back_whole(spark):
    draw = random.Random(5)
    words = ["alpha ", "beta\n", "x", "été ", "<|endoftext|>", "  ", "12 "]
    texts = [(1, None), (2, ""), (2, "same id"), (2, "same id"), (None, "no id"), (3, " word" * 31), (4, " word" * 32), (5, "x y " * 500)]
    texts += [(k, "".join(draw.choices(words, k=draw.randrange(60)))) for k in range(10, 200)]
    documents = spark.createDataFrame([(i, t, "?") for i, t in texts], "doc_id long, text string, ids string").repartition(5)
    rows = packing.packed_sequences(documents, vocabulary_path(), size=32, end_id=7).collect()
    library = Tokenizer.from_file(vocabulary_path())
    expected = sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 7]) for i, t in texts)
    found, last = [], {}
    for row in sorted(rows, key=lambda r: (str(r["doc_id"]), r["piece"])):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] <= 32 and (row["piece"] == 0 or len(ids) == 32)
        last.setdefault((str(row["doc_id"]), row["piece"]), []).append((row["start"], ids))
    for (i, piece), parts in last.items():
        if piece == 0:
            for start, ids in parts:
                if ids[-1] == 7 or len(parts) > 1:
                    found.append((i, ids))
                else:
                    whole = ids + [x for p in range(1, 1000) for s, more in last.get((i, p), []) for x in more]
                    found.append((i, whole))
    assert sorted(found) == expected
    assert packing.packed_sequences(documents.limit(0), vocabulary_path()).count() == 0


def test_few_sequences_over_many_partitions(spark):
    draw = np.random.default_rng(2)
    lengths = np.concatenate([draw.integers(1, 300, 30_000), draw.integers(300, 1025, 12_000)])
    lengths = dict(enumerate(draw.permutation(lengths).tolist()))
    pieces = spark.createDataFrame(list(lengths.items()), "piece_key long, length long")
    places = packing.pack_pieces(pieces).collect()
    assert sorted(r["piece_key"] for r in places) == list(lengths)
    used = packed_tightly(places, lengths, 1024)
    assert used <= 1.001 * sum(lengths.values()) / 1024 + 1


def test_half_full_sequences_of_partitions_meet(spark):
    # Every partition ends with one sequence that is hardly filled: a few items each.
    count = 64 * 64 * 20
    pieces = spark.range(count).select(F.col("id").alias("piece_key"), F.lit(700).cast("long").alias("length"))
    small = spark.range(count, count + 40).select(F.col("id").alias("piece_key"), F.lit(300).cast("long").alias("length"))
    places = packing.pack_pieces(pieces.union(small)).groupBy("sequence_id").count()
    assert places.count() == count


def test_best_fit_leaves_no_two_bins_that_fit_together():
    draw = np.random.default_rng(4)
    for _ in range(50):
        lengths = draw.integers(1, 101, draw.integers(0, 60))
        bins, offsets, full = packing.best_fit(lengths, 100)
        assert np.array_equal(np.bincount(bins, lengths, len(full)), full) and (full <= 100).all()
        assert len(full) < 2 or np.sort(full)[:2].sum() > 100
