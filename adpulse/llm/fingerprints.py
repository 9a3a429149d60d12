"""Document fingerprints: of a text's shingle hashes, all below a fixed threshold.

Because the threshold is the same for every text, fingerprints of parts can be merged by union, and a short
text can be looked up in a long one. A text with few hashes below the threshold keeps its FEWEST smallest ones
instead, which merge the same way. Everything is built from Spark's own functions.

Defined cases: null counts as empty; texts without words have an empty fingerprint, alike only to each other;
a text of fewer words than a shingle is one shingle; rows without an id come first in the order of documents,
and rows with one id stand in the order of their texts' hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus

SHINGLE_WORDS = 5
KEPT_FRACTION = 16  # one hash in so many
FEWEST = 16
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = _LOWEST + (1 << 64) // KEPT_FRACTION


def _with(value: Column, use) -> Column:
    """use(value), where value is worked out once although use may name it in a loop."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column) -> Column:
    """The kept shingle hashes of a text in ascending order."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        all_hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(_with(all_hashes, keep))

    def keep(h: Column) -> Column:
        return _with(F.array_distinct(F.filter(h, lambda x: x < THRESHOLD)), lambda low: F.when(
            F.size(low) >= FEWEST, F.sort_array(low)).otherwise(F.slice(F.sort_array(F.array_distinct(h)), 1, FEWEST)))

    return _with(words, hashes)


def likeness(a: Column, b: Column) -> Column:
    """Share of the smaller text's shingles that the other has, estimated where both sketches are complete."""
    def complete_to(s: Column) -> Column:
        return F.when(F.size(s) < FEWEST, F.lit(_HIGHEST)).otherwise(F.greatest(F.array_max(s), F.lit(THRESHOLD)))

    def compare(limit: Column) -> Column:
        x, y = F.filter(a, lambda h: h <= limit), F.filter(b, lambda h: h <= limit)
        smaller = F.least(F.size(x), F.size(y))
        return F.when(smaller > 0, F.size(F.array_intersect(x, y)) / smaller).otherwise(0.0)

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(_with(F.least(complete_to(a), complete_to(b)), compare))


def fingerprint(kept: Column) -> Column:
    """A sketch as text."""
    return F.array_join(F.transform(kept, F.hex), " ")


def with_next_document(documents: DataFrame) -> DataFrame:
    """Every row with the sketch and text of the document that follows it; the first follows the last.

    Documents are dealt out by ranges of doc_id, so their texts move once. Each range also gets a copy of
    the first document of the range behind it.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] \
        if parts > 1 else None
    bounds = F.lit(sorted(set(bounds or []))).cast("array<long>")
    place = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    rows = rows.withColumn("place", place)
    first = rows.groupBy("place").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "text_key")).alias("row"))
    first = [(r["place"], r["row"]["doc_id"], r["row"]["text_key"]) for r in first.orderBy("place").collect()]  # one row per range
    behind = [(before, doc_id, key) for (before, _, _), (_, doc_id, key) in zip(first, first[1:] + first[:1])]
    ids = [i for _, i, _ in behind if i is not None]
    goes_to = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(i).cast("long").alias("id"), F.lit(k).alias("key"))
                        for p, i, k in behind]) if behind else F.lit(None).cast("array<struct<place:int,id:long,key:long>>")
    copies = (rows.where(F.col("doc_id").isin(ids) | F.col("doc_id").isNull())
              .withColumn("place", F.explode(F.transform(F.filter(goes_to, lambda g: g["id"].eqNullSafe(F.col("doc_id"))
                                                                  & (g["key"] == F.col("text_key"))), lambda g: g["place"]))))
    dealt = rows.withColumn("copy", F.lit(False)).union(copies.withColumn("copy", F.lit(True)))
    dealt = dealt.withColumn("kept", sketch(F.col("text")))
    order = Window.partitionBy("place").orderBy("copy", F.col("doc_id").asc_nulls_first(), "text_key")
    return (dealt.withColumn("next", F.lead(F.struct("text", "kept")).over(order)).where("not copy")
            .select("doc_id", "text", "kept", F.col("next.text").alias("next_text"), F.col("next.kept").alias("next_kept")))


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole documents table, each compared with an edited text and with the next document.

    The edited text has its last half replaced by as much of the next document's beginning.
    """
    rows = with_next_document(read_corpus(spark, folder))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "kept", "next_kept", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "kept", "next_kept",
                       F.transform(F.array("edited"), sketch)[0].alias("edited_kept"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("kept")).alias("fingerprint"),
                       fingerprint(F.col("edited_kept")).alias("edited_fingerprint"),
                       likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                       likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))
