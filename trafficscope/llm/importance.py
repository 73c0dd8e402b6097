"""Draws documents that resemble a target collection, by importance resampling.

Words are hashed to buckets.  How much more frequent a bucket is in the target
than in the corpus is its gain, kept in one array; a document's weight is the
sum over its words.  Weights with Gumbel noise added are scores, and the
documents with the highest scores are a draw without replacement in proportion
to the weights' exponentials.

Exact ranks come from parallel sorting by regular sampling.  Every task sorts
its rows, and rows at regular distances in these runs, put in order, give
splitters that cut all rows into segments of nearly equal size.  Each segment is
then sorted on its own, and the sizes of the segments before it complete the ranks.
Segments behind the last drawn row are never exchanged.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trafficscope.llm import words as w
from trafficscope.llm.frames import stored
from trafficscope.sources.tables import read_table

BUCKETS = 10_000
SEGMENT_ROWS = 200_000
LONG_WORD = 48

# Letters and digits in lower case, and every byte beyond ASCII; 0 for what separates words.
_WORD_BYTE = np.arange(256, dtype=np.uint8)
_WORD_BYTE[ord("A") : ord("Z") + 1] += 32
_WORD_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = 0


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, without the final inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def word_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text row of every word: its CRC-32 modulo ``buckets``, for all words at once."""
    data, offsets = w.buffer(pc.fill_null(texts, b""))
    data = _WORD_BYTE[data]
    inside = np.concatenate(([False], data != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, size = edges[0::2], edges[1::2] - edges[0::2]
    order = np.argsort(-size, kind="stable")
    first, sizes = start[order], size[order]
    crc = np.full(len(start), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(min(int(sizes[0]), LONG_WORD) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -i, side="left"))  # words longer than i stand first
        crc[:n] = _CRC[(crc[:n] ^ data[first[:n] + i]) & 255] ^ (crc[:n] >> 8)
    crc = ~crc
    for i in range(int(np.searchsorted(-sizes, -LONG_WORD, side="left"))):
        crc[i] = zlib.crc32(data[first[i] : first[i] + sizes[i]])
    bucket = np.empty(len(start), dtype=np.int64)
    bucket[order] = crc % np.uint32(buckets)
    return bucket, np.searchsorted(offsets, start, side="right") - 1


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Words per bucket over all texts.  Each task sends at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in w.chunks(batch.column(0)):
                total += np.bincount(word_buckets(part, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, with one word added to every bucket."""
    more, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + more) / ((s + 1) * (all_target + more))))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_features, weight, score) of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1)):
                bucket, row = word_buckets(texts, len(gains))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(np.bincount(row, minlength=len(texts))),
                    pa.array(np.bincount(row, gains[bucket], len(texts)).astype(np.int64)),
                ], ["doc_id", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, f"doc_id {id_type}, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def _in_order() -> list:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def _keys(batch: pa.RecordBatch) -> list[tuple]:
    """What orders the rows, as tuples: high scores first, then small ids, then rows without an id."""
    return [(-score, doc is None, doc) for doc, score in
            zip(batch.column("doc_id").to_pylist(), batch.column("score").to_pylist())]


def splitters(rows: DataFrame, segment_rows: int) -> list[tuple]:
    """Keys that cut the rows into segments of at most about twice ``segment_rows``.

    Every ``step``-th row of each sorted run is a sample.  The samples are themselves
    ranked by this method, so no task holds more than a segment of them.
    """
    rows = rows.select("doc_id", "score").coalesce(max(1, segment_rows // 8))
    step = segment_rows // rows.select(F.spark_partition_id().alias("run")).distinct().count()

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            first = -(seen + 1) % step
            yield batch.take(pa.array(range(first, len(batch), step), pa.int64()))
            seen += len(batch)

    samples = stored(rows.sortWithinPartitions(*_in_order()).mapInArrow(regular, rows.schema), "samples")
    ranked = best_ranks(samples, samples.count(), segment_rows)
    chosen = ranked.where(F.col("rank") % (segment_rows // step) == 0).select("doc_id", "score")
    return sorted((-r.score, r.doc_id is None, r.doc_id) for r in chosen.collect())


def best_ranks(rows: DataFrame, drawn: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... for the ``drawn`` highest scores, ties to the smaller doc_id; else null.

    ``rows`` are stored rows with ``doc_id`` and ``score``.  Rows equal in both take ranks next to each other.
    """
    n = rows.count()
    cuts = splitters(rows, segment_rows) if n > segment_rows else []

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array([bisect_right(cuts, key) for key in _keys(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], [*batch.schema.names, "segment"])

    schema = StructType([*rows.schema.fields, StructField("segment", IntegerType())])
    rows = rows.mapInArrow(segment, schema) if cuts else rows.withColumn("segment", F.lit(0))
    sizes = dict(rows.groupBy("segment").count().collect()) if cuts else {0: n}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(cuts) + 1))]
    last = bisect_right(before, drawn - 1) - 1 if drawn else -1  # the segment of the last drawn row
    starts = rows.sparkSession.createDataFrame(list(enumerate(before[: last + 1])), "segment int, before long")
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*_in_order()))
    ranked = (rows.join(F.broadcast(starts), "segment")
              .withColumn("rank", within + F.col("before")).drop("before")
              .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    rest = rows.where(F.col("segment") > last).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("segment")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                      seed: int = 2024, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; those with a rank are drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded
    down.  ``target`` holds the texts to resemble.  A null text has no words.  A null id
    scores like an empty one and ranks behind equal scores with an id; repeated rows
    count singly.  Without any target text, rare words weigh most.  Further columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(importance_scores(docs, gains, seed), "importance")
    long_enough = F.col("n_features") >= min_words
    candidates = scored.where(long_enough)
    ranked = best_ranks(candidates, candidates.count() * percent // 100, segment_rows)
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the stored documents, those most like the benchmark texts more often."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
