"""Benchmark decontamination by winnowing.

Of every GUARANTEED consecutive words, the smallest hash of the GRAM-word sequences among them is kept as
a fingerprint. A span of that many words that a document and a benchmark item share has the same smallest
hash in both, so joining fingerprints finds every such span. Each match is then extended word by word; it
counts when the shared run reaches GUARANTEED words. Items with fewer words must occur whole.

Defined cases: words are runs of ASCII letters (case ignored), digits and non-ASCII characters; null and
wordless texts have no words and match nothing; repeated rows each get the same result; an item without an
id marks words as hit but isn't listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.key_filter import key_bits, may_match
from adpulse.llm.staging import read_corpus, stage
from adpulse.llm.text_arrays import find_words, hash_spans, hash_windows, mix, utf8_runs

GUARANTEED, GRAM = 13, 6
WINDOW = GUARANTEED - GRAM + 1
SIDE = GUARANTEED - GRAM
#: A fingerprint travels with the words from SIDE before it to SIDE after it.
CONTEXT = 2 * SIDE + GRAM
CONTAMINATED_SHARE = 20  # one word in so many

_MATCH = "struct<print:long,at:int,size:int,context:binary>"


def fingerprints(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Positions of the kept GRAM-word sequences among the word hashes of many texts."""
    grams = hash_windows(words, GRAM)
    n = len(grams) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    whole = owner[:n] == owner[GUARANTEED - 1:]
    least, reach = grams, 1
    while reach < WINDOW:
        step = min(reach, WINDOW - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    kept = np.zeros(len(grams), bool)
    for k in range(WINDOW):
        kept[k:k + n] |= whole & (grams[k:k + n] == least)
    return np.flatnonzero(kept)


def whole_matches(words: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every `size`-word sequence inside a text."""
    grams = hash_windows(words, size)
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    at = np.flatnonzero(owner[:len(grams)] == owner[size - 1:]) if len(grams) else np.zeros(0, np.int64)
    return at, mix(grams[at] + np.uint64(size))


def _describe(sizes: list[int], items: bool, bits: np.ndarray | None) -> Callable:
    """Word count and fingerprints of texts: of items all, of documents those that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = None if bits is None else may_match(bits)
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"]):
                starts, ends, before = find_words(data, offsets, "alphanumeric")
                words, counts = hash_spans(data, starts, ends), np.diff(before)
                at = fingerprints(words, before)
                found = [(at, hash_windows(words, GRAM)[at] if len(at) else np.zeros(0, np.uint64), GUARANTEED)]
                for size in sizes:
                    at, prints = whole_matches(words, before, size)
                    if items:  # a short item is one window, a longer one has none of this size
                        own = counts[np.searchsorted(before, at, "right") - 1] == size
                        at, prints = at[own], prints[own]
                    found.append((at, prints, size))
                at, prints = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                size = np.concatenate([np.full(len(x[0]), x[2], np.int32) for x in found])
                if allowed is not None:
                    keep = allowed(prints)
                    at, prints, size = at[keep], prints[keep], size[keep]
                owner = np.searchsorted(before, at, "right") - 1
                order = np.argsort(owner, kind="stable")
                at, prints, size, owner = at[order], prints[order], size[order], owner[order]
                around = at[:, None] + np.arange(-SIDE, CONTEXT - SIDE)
                inside = (around >= before[owner][:, None]) & (around < before[owner + 1][:, None])
                context = np.where(inside, words[np.clip(around, 0, max(len(words) - 1, 0))], np.uint64(0)) if len(at) \
                    else np.zeros((0, CONTEXT), np.uint64)
                matches = pa.StructArray.from_arrays([
                    pa.array(prints.view(np.int64)), pa.array((at - before[owner]).astype(np.int32)), pa.array(size),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * CONTEXT), len(at), [
                        None, pa.py_buffer(np.ascontiguousarray(context))]).cast(pa.binary())],
                    ["print", "at", "size", "context"])
                bounds = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                keys = {c: batch[c][first:last] for c in batch.schema.names if c != "text"}
                yield pa.record_batch(keys | {"n_words": pa.array(counts.astype(np.int64)),
                                              "matches": pa.ListArray.from_arrays(pa.array(bounds), matches)})
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each shared fingerprint over the equal words beside it and keep runs that are long enough."""
    for batch in batches:
        here, there = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(-1, CONTEXT)
                       for c in ("context", "item_context"))
        same = (here == there) & (here != 0)
        left = np.logical_and.accumulate(same[:, :SIDE][:, ::-1], axis=1).sum(axis=1)
        right = np.logical_and.accumulate(same[:, SIDE + GRAM:], axis=1).sum(axis=1)
        at, size = batch["at"].to_numpy().astype(np.int64), batch["size"].to_numpy().astype(np.int64)
        short = size < GUARANTEED
        start, end = np.where(short, at, at - left), np.where(short, at + size, at + GRAM + right)
        keep = short | (same[:, SIDE:SIDE + GRAM].all(axis=1) & (end - start >= GUARANTEED))
        table = pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "item_id": batch["item_id"],
                                 "start": pa.array(start), "end": pa.array(end)})
        yield table.filter(pa.array(keep))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row its words, the words inside spans shared with the benchmark, and the items hit."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    shorter = list(range(1, GUARANTEED))
    prints = stage(items.mapInArrow(_describe(shorter, True, None),
                                    f"item_id string, n_words long, matches array<{_MATCH}>"), "benchmark-prints")
    sizes = [r[0] for r in prints.where(F.col("n_words").between(1, GUARANTEED - 1)).select("n_words").distinct().collect()]
    prints = prints.select("item_id", F.inline("matches"))

    bits = key_bits(prints, "print")

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = stage(keyed.mapInArrow(_describe(sorted(sizes), False, bits),
                                       f"doc_id long, text_key long, n_words long, matches array<{_MATCH}>"),
                      "document-prints")
    shared = (described.select("doc_id", "text_key", F.inline("matches"))
              .join(prints.select("item_id", "print", "size", F.col("context").alias("item_context")), ["print", "size"])
              .select("doc_id", "text_key", "item_id", "at", "size", "context", "item_context"))
    spans = shared.mapInArrow(_extend, "doc_id long, text_key long, item_id string, start long, end long")
    hits = spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                          lambda done, s: F.struct(
                              (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["to"]))).alias("n"),
                              F.greatest(done["to"], s["end"]).alias("to")))["n"]
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"), "items")
    return described.join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than one word in CONTAMINATED_SHARE comes from the benchmark."""
    bad = benchmark_overlap(documents, benchmark).where(_contaminated()).select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    # Columns are named with their table, as documents may have any others.
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents["text"]) == bad["bad_key"])
    return documents.join(bad, same, "left_anti")


def corpus_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of the whole documents table, with a digest of the item ids."""
    found = benchmark_overlap(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"))
