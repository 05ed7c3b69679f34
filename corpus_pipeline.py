"""From raw documents to training sequences, in stages that each write their output.

Every stage takes (spark, docs, folder) and returns the documents that go on, so a run
can be resumed from the last table written. `folder` holds the tables that a stage
needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from markbook.session import Scratch
from markbook.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn from the labelled documents that are there and drop what scores as toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scratch = Scratch(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage-{number}")
    return docs
