"""From raw documents to shards of a training corpus.

Quality rules first drop poor texts, then one document of each group of near
duplicates stays, documents with benchmark passages go, the sources are mixed
to their target weights, and every document gets its shard.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. ``run`` applies them all and writes each
stage's result to the shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationseries.llm.decontaminate import drop_contaminated
from stationseries.llm.mixing import mix_documents
from stationseries.llm.near import drop_near_duplicates
from stationseries.llm.quality import keep_good
from stationseries.llm.shards import assign_shards
from stationseries.llm.storage import read_documents, save


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules judge to be poor."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_documents(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard."""
    return assign_shards(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the stored documents to documents with shards."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs
