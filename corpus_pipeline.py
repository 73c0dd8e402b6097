"""Prepares a document corpus for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes (spark, docs, data folder) and returns the documents it keeps,
with the columns of ``docs``; the last returns their tokens.  Every stage's
result is written to the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficscope.llm.bpe import encode_documents, tokenizer_file
from trafficscope.llm.decontaminate import drop_contaminated
from trafficscope.llm.frames import stored
from trafficscope.llm.line_dedup import remove_repeated_lines
from trafficscope.llm.near_duplicates import keep_one_of_each
from trafficscope.llm.quality import keep_good_documents, learning_labels
from trafficscope.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good_documents(docs, learning_labels(spark, data_dir))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; what is left of each, even if empty, stays."""
    return remove_repeated_lines(docs).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
