"""Exact duplicate removal with separate treatment of very frequent texts.

Texts are equal when their SHA-256 digests are.  A mergeable Misra-Gries sketch
(``approx_top_k``) names the most frequent digests; their exact sizes and
winners are counted with map-side combining and broadcast, at most
``FREQUENT`` rows, so that copies of a text that fills a third of the corpus
never meet in one task.  Every other digest holds at most a share of about
``1 / FREQUENT`` of the rows and goes through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficscope.llm.frames import stored
from trafficscope.sources.tables import read_table

FREQUENT = 1_000
TRACKED = 16_384


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the copy that stays, the group's size and the digest.

    Of equal texts the row with the largest id stays.  A null text counts as
    empty.  Rows that repeat both id and text are copies of one document: each
    counts in ``group_size`` and they share ``kept``.  A null id loses to any
    other.  Further columns of ``docs`` are ignored; an empty table gives none.
    """
    digests = stored(docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256).alias("text_sha256"),
    ), "digests")
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top")).select(
        F.explode("top.item").alias("text_sha256"))
    winners = (digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
               .groupBy("text_sha256")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .where("group_size > 1"))
    winners = stored(winners, "frequent-digests")
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"keep_id": F.max("doc_id").over(group), "group_size": F.count(F.lit(1)).over(group)}))
    everything = digests.join(F.broadcast(winners), "text_sha256").unionByName(rest)
    return everything.select("doc_id", "keep_id", "group_size",
                             F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among the stored documents and say which copy stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
