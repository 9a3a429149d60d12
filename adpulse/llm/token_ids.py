"""Token ids of a corpus as compact binary files, and readers of them.

Texts are put in order of doc_id, encoded, ended with an end id and packed with Simple-8b. A file row
holds one document: its id, its number of tokens, the packed words, and how many words each block has,
so a reader can start at any block. Files are Parquet, which any store that Spark can write to takes.

Encoding works on units that no token crosses (a white-space character and what follows it). Each distinct
unit of a run of texts is encoded once; the vocabulary and its merges come from a file of the tokenizers library.

Defined cases: a null text counts as empty and holds only the end id; rows without an id come first; rows
with one id stand in the order of their texts' hashes.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm import simple8b
from adpulse.llm.staging import read_corpus, stage
from adpulse.llm.text_arrays import hash_spans, utf8_runs

END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
#: Units are encoded once in so many bytes of text.
RUN_BYTES = 4_000_000

_FILE_COLUMNS = "doc_id long, shard int, start_in_shard long, n_tokens long, words binary, block_words binary"
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_SOLID = ~_WHITE  # bytes that surely don't begin or continue a white-space character
_SOLID[0x80:0xC4] = False
_SOLID[[0xE1, 0xE2, 0xE3]] = False
_JOINING = r"^(?:[\t-\r ](?:[\t-\r ]|[^\x00-\x7F]|$)|[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class UnitEncoder:
    """Ids of many texts at once, from a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = byte_symbols()
        self.special = [t["content"] for t in content["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
                 if token not in self.special}
        self.library = Tokenizer.from_file(path)
        coding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ranks, self.encode, self.encode_piece = ranks, coding.encode_ordinary, coding._encode_single_piece
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of one run, one after another, and the number of ids of each."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[:-2] = _WHITE[data[:-1]] & _SOLID[data[1:]]
        begins[offsets[1:] - 1] = False  # what follows belongs to the next text
        begins[offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        _, first, unit = np.unique(hash_spans(data, starts, ends, cased=True), return_index=True, return_inverse=True)
        flat, sizes = self._encode_units(data, starts[first], ends[first])
        at = np.cumsum(sizes) - sizes
        counts = sizes[unit]
        upto = np.cumsum(counts)
        ids = flat[np.arange(upto[-1]) + np.repeat(at[unit] - upto + counts, counts)]
        total = np.append(0, upto)[np.searchsorted(starts, offsets)]
        return ids, np.diff(total)

    def _encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units and the number of each. They are encoded in one go, as no token crosses a unit's start."""
        sizes = ends - starts + 1  # each gets a line end in front, which is a token of its own unless more white space follows
        upto = np.cumsum(sizes)
        joined = data[np.maximum(np.arange(upto[-1]) + np.repeat(starts - 1 - upto + sizes, sizes), 0)]
        joined[upto - sizes] = 0x0A
        keep = np.ones(len(joined), bool)
        keep[(upto - sizes)[_WHITE[data[starts]]]] = False  # these have a border already
        ids = np.array(self.encode(joined[keep].tobytes().decode("utf-8")), np.uint32)
        bordered = ~_WHITE[data[starts]]
        ends_at = np.cumsum(ends - starts + bordered)
        bounds = np.append(0, np.searchsorted(np.cumsum(self.token_bytes[ids]), ends_at) + 1)
        keep = np.ones(len(ids), bool)
        keep[bounds[:-1][bordered]] = False
        return ids[keep], np.diff(bounds) - bordered

    def set_apart(self, texts: pa.Array) -> tuple[pa.Array, dict[int, np.ndarray]]:
        """The texts without those that must be encoded alone, and the ids of these as the library gives them.

        These hold a special token's string, or begin with white space that could join a unit before it.
        """
        found = pc.match_substring_regex(texts, _JOINING)
        for token in self.special:
            found = pc.or_(found, pc.match_substring(texts, token))
        rows = np.flatnonzero(found.fill_null(False).to_numpy(zero_copy_only=False)).tolist()
        alone = {k: np.array(self.library.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32) for k in rows}
        return pc.if_else(found, "", texts) if rows else texts, alone


@lru_cache(maxsize=1)
def encoder(path: str) -> UnitEncoder:
    return UnitEncoder(path)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[np.cumsum(counts + 1) - 1] = False
    out[keep] = ids
    return out


def _pack(path: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, total = encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, special = encode.set_apart(batch["text"])
            for first, last, data, offsets in utf8_runs(texts, RUN_BYTES):
                ids, counts = encode.ids(data, offsets)
                if own := [k for k in special if first <= k < last]:
                    parts = np.split(ids, np.cumsum(counts)[:-1])
                    for k in own:
                        parts[k - first] = special[k]
                    ids, counts = np.concatenate(parts), np.array([len(x) for x in parts])
                ids, counts = _with_end(ids, counts, end_id), counts + 1
                words, block_words, blocks = simple8b.encode(ids, counts)
                upto = np.append(0, np.cumsum(blocks))
                word_bounds = np.append(0, np.cumsum(block_words))[upto]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first:last], "shard": pa.array(np.full(last - first, shard, np.int32)),
                    "start_in_shard": pa.array(total + np.cumsum(counts) - counts), "n_tokens": pa.array(counts),
                    "words": _slices(words, word_bounds), "block_words": _slices(block_words.astype(np.uint8), upto)})
                total += int(counts.sum())
    return run


def _slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of values between the bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of every text under path, in ascending order of doc_id over the files in name order."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(_pack(vocabulary, end_id), _FILE_COLUMNS).write.parquet(path))


def unpack_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a batch of file rows, one document after another, and the number of ids of each."""
    counts = batch["n_tokens"].to_numpy()
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
    block_words = np.frombuffer(b"".join(batch["block_words"].to_pylist()), np.uint8).astype(np.int64)
    return simple8b.decode(words, block_words, counts).astype(np.uint32), counts


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch[k:k + 500]
            ids, counts = unpack_rows(part)
            raw, bounds = memoryview(ids.astype("<u4").tobytes()), np.append(0, np.cumsum(counts)) * 4
            yield pa.record_batch({
                "doc_id": part["doc_id"], "shard": part["shard"], "start_in_shard": part["start_in_shard"],
                "n_tokens": pa.array(counts),
                "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())})


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its place in the whole sequence, its length and a checksum."""
    rows = spark.read.schema(_FILE_COLUMNS).parquet(path).mapInArrow(
        _digest, "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long")
    rows = stage(rows, "token-digests")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole documents table as token files on the shared folder and describe them."""
    from adpulse.session import scratch_path

    path = scratch_path(spark, "token-files")
    write_token_files(read_corpus(spark, folder), path, vocabulary_path())
    return describe_token_files(spark, path)
