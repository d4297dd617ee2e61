"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage's result is written to the
session's shared checkpoint folder and read back, so a lost executor or a
failed stage never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.llm import decontaminate, linededup, nearjoin, packing, quality
from revsift.llm.staging import staged
from revsift.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that read like their language."""
    return quality.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each widely shared line in one document only."""
    return linededup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return nearjoin.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_shared_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
