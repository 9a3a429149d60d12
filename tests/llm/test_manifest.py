"""Manifest proofs against a tree built by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for every leaf the digests before and after it on each level."""
    proofs, owners = [[] for _ in level], [[k] for k in range(len(level))]
    while len(level) > 1:
        above, above_owners = [], []
        for k in range(0, len(level), 8):
            run = level[k:k + 8]
            for j in range(len(run)):
                for leaf in owners[k + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(sha("".join(run)))
            above_owners.append([leaf for j in range(len(run)) for leaf in owners[k + j]])
        level, owners = above, above_owners
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "": 65, None: 9, "é": 64, "zh": 1}, {k: 1 for k in "abcdefghij"}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(k if k % 7 else None, lang, f"text {k % 50}", "clash") for lang, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, proof string").repartition(5)
    leaf = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    found = manifest.prove_rows(table.withColumn("leaf", leaf), "lang", "doc_id", "leaf")
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("siblings", manifest.proof_digest(F.col("proof")))

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(part(doc_id) + part(lang) + part(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    expected = []
    for lang, rest in zip(order, above):
        for (*_, leaf), proof in zip(sorted(groups[lang]), trees[lang][1]):
            expected.append((leaf, trees[lang][0], root, sha("".join(a + b for a, b in proof + rest)), root))
    got = found.select("leaf", "subroot", "root", "siblings", "folded").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_no_rows_and_changed_rows(spark):
    table = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang"), manifest.row_digest(F.col("id")).alias("leaf"),
                                   manifest.row_digest(F.when(F.col("id") == 4, -1).otherwise(F.col("id"))).alias("received"))
    assert manifest.prove_rows(table.limit(0), "lang", "doc_id", "leaf").count() == 0
    proved = manifest.prove_rows(table, "lang", "doc_id", "leaf")
    changed = proved.where(manifest.folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in changed.collect()] == [4]
