"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask secrets and encode.

Each stage takes (spark, docs, folder) and works on everything the stage before it kept. Stages are joined by
Parquet tables on the shared folder, so a failed run can go on from the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import decontaminate, jaccard_join, merge_dropout, secrets, toxicity
from adpulse.llm.staging import read_corpus, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.remove_toxic(docs, read_corpus(spark, folder, "labels"), read_corpus(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with too many words from benchmark items go."""
    return decontaminate.remove_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in texts are replaced by a marker."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become token ids."""
    return merge_dropout.encode_texts(docs, merge_dropout.model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_corpus(spark, folder)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs
