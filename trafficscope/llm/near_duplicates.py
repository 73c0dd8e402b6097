"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Documents with equal sets of word n-grams form one text and are joined once.
Texts whose MinHash signatures agree on all rows of a band meet in a bucket,
and every pair in a bucket is verified on the full n-gram sets.  A bucket that
is too large for one task is cut into blocks, and each pair of blocks is a task
of its own; only counts and spanning links leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.llm import words as w
from trafficscope.llm.bloom import BloomFilter
from trafficscope.llm.components import connected_components
from trafficscope.llm.frames import stored
from trafficscope.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
ROWS = 4
RECALL = 0.9999
#: A bucket is cut so that a block holds about so many texts and n-grams.
BLOCK_TEXTS, BLOCK_NGRAMS = 200, 400_000
SLICE_BYTES = 1 << 19
_CELLS = 4_000_000


def band_count(similarity: float, rows: int = ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` hashes that find a pair of this similarity with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1


def ngram_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text with fewer than ``size`` words, but at least one, has one n-gram: all its words.
    """
    found = w.words(texts)
    grams, first = w.windows(found.hash, found.row, size)
    row = found.row[first]
    count = np.bincount(found.row, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.concatenate(([0], np.cumsum(count)))
        whole = [w.mix(np.sum(found.hash[begin[i] : begin[i + 1]] * w.powers(size + 1)[1 : count[i] + 1], keepdims=True)
                       + np.uint64(count[i])) for i in short]
        grams, row = np.concatenate([grams, *whole]), np.concatenate([row, short])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[new], row[new]
    return grams, np.searchsorted(row, np.arange(len(texts) + 1))


def signatures(grams: np.ndarray, begin: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """Band hashes (texts x bands) of non-empty n-gram sets."""
    factors = w.powers(2 * bands * rows + 2)[2:]
    result = np.zeros((bands, len(begin) - 1), dtype=np.uint64)
    for band in range(bands):
        for i in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat((grams ^ factors[2 * i]) * factors[2 * i + 1], begin[:-1])
            result[band] = w.mix(result[band] * factors[0] + least + np.uint64(band + 1))
    return result.T


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``a`` with all in ``b``."""
    result = np.zeros((len(a), len(b)), dtype=np.float32)
    if not a or not b:  # a block may have no texts
        return result
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    values = [np.concatenate(x) for x in (a, b)]
    shared = np.intersect1d(*values)
    if not len(shared):
        return result
    hits = []
    for row, value in zip(rows, values):
        at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
        keep = shared[at] == value
        order = np.argsort(at[keep], kind="stable")
        hits.append((row[keep][order], at[keep][order]))
    width = max(1, _CELLS // (len(a) + len(b)))
    for start in range(0, len(shared), width):
        size = min(width, len(shared) - start)
        part = []
        for (row, at), n in zip(hits, (len(a), len(b))):
            lo, hi = np.searchsorted(at, (start, start + size))
            table = np.zeros((n, size), dtype=np.float32)
            table[row[lo:hi], at[lo:hi] - start] = 1
            part.append(table)
        result += part[0] @ part[1].T
    return result


def _lists(column) -> list[np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, offsets = np.asarray(column.flatten()), np.asarray(column.offsets) - column.offsets[0].as_py()
    return [values[i:j] for i, j in zip(offsets[:-1], offsets[1:])]


def _roots(near: np.ndarray) -> np.ndarray:
    """Smallest position that each position is linked to, directly or not."""
    root = np.arange(len(near))
    while True:
        least = np.where(near, root[None, :], len(near)).min(axis=1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def verify_block(table: pa.Table, similarity: float) -> pa.Table:
    """Compare the texts of two blocks of one bucket.

    Returns each text's links found here, in documents, and a link to the
    first text of its group.  A pair that shares several buckets counts in the
    smallest one only.
    """
    left, right = (np.flatnonzero(np.asarray(table["side"]) != side) for side in (1, 0))
    ids, copies = np.asarray(table["text_id"]), np.asarray(table["copies"], dtype=np.float64)
    bucket = table["bucket"][0].as_py()
    grams = _lists(table["grams"])
    earlier = [x[x < bucket] for x in _lists(table["buckets"])]
    pick = lambda sets, at: [sets[i] for i in at]
    shared = overlaps(pick(grams, left), pick(grams, right))
    size = np.array([len(g) for g in grams], dtype=np.float64)
    near = shared >= similarity * (size[left][:, None] + size[right][None, :] - shared) - 1e-9
    near &= left[:, None] != right[None, :]
    links = np.zeros(len(ids))
    counted = near & (overlaps(pick(earlier, left), pick(earlier, right)) == 0)
    np.add.at(links, left, counted @ copies[right])
    if (table["side"][0].as_py()) != 2:  # two different blocks: the right one has links too
        np.add.at(links, right, copies[left] @ counted)
    whole = np.zeros((len(ids), len(ids)), dtype=bool)
    whole[np.ix_(left, right)] = near
    root = _roots(whole | whole.T)
    seen = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"text_id": ids[seen], "first_id": ids[root[seen]], "links": links[seen].astype(np.int64)})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, size: int = WORDS,
                    wordless_alike: bool = False) -> DataFrame:
    """(doc_id, class_id, n_links) for every document.

    Documents whose sets of ``size``-word n-grams have a Jaccard similarity of
    at least ``similarity`` are linked; ``n_links`` counts a document's links
    and ``class_id`` is the smallest doc_id that it is linked to through any
    chain.  Words are compared in lower case without punctuation.  Texts that
    are null or have no words are linked to nothing; if ``wordless_alike``, they
    share a class nevertheless.  doc_id is an integer;
    rows that repeat it are one document.  Further columns are ignored.
    """
    bands = band_count(similarity)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1), SLICE_BYTES):
                grams, begin = ngram_sets(texts, size)
                some = np.flatnonzero(np.diff(begin))
                offsets = np.append(begin[some], begin[-1])
                ids = batch.column(0).slice(at, len(texts))
                band, total = np.zeros((len(some), bands), np.uint64), np.zeros(len(texts), np.uint64)
                if len(some):
                    band = signatures(grams, offsets, bands)
                    total[some] = np.add.reduceat(w.mix(grams), offsets[:-1])
                count = np.zeros(len(texts) + 1, dtype=np.int32)
                count[some + 1] = bands
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(total.view(np.int64)), pa.array(np.diff(begin).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(count, dtype=np.int32)), pa.array(band.reshape(-1).view(np.int64))),
                ], ["doc_id", "grams_hash", "n_grams", "bands"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, grams_hash long, n_grams long, bands array<long>"), "signatures")
    same = ["grams_hash", "n_grams"]
    texts = stored(signed.where("n_grams > 0").groupBy(*same).agg(
        F.min("doc_id").alias("text_id"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands")), "texts")

    member = texts.select("text_id", "n_grams", F.explode("bands").alias("bucket"))
    buckets = (member.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("texts"), F.sum("n_grams").alias("total"),
                    F.sum(F.xxhash64("text_id") % (1 << 40)).alias("members"))
               .where("texts > 1")
               # buckets with the same members would verify the same pairs
               .groupBy("members", "texts", "total").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("total") / BLOCK_NGRAMS))
                       .cast("int").alias("blocks")))
    placed = stored(member.join(buckets, "bucket").groupBy("text_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "blocks"))).alias("places")), "places")
    wanted = BloomFilter(placed.select(F.xxhash64("text_id")))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.contains(np.asarray(batch.column(2)).view(np.uint64))))
            for at, part in w.chunks(batch.column(1), SLICE_BYTES):
                grams, begin = ngram_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)),
                     pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(grams.view(np.int64)))],
                    ["text_id", "grams"])

    sets = (docs.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(shingle, "text_id long, grams array<long>")
            .join(placed, "text_id").join(texts.select("text_id", "copies"), "text_id").dropDuplicates(["text_id"]))
    block = F.expr("cast(pmod(xxhash64(text_id, place.bucket), place.blocks) as int)")
    sent = (sets.withColumn("place", F.explode("places")).withColumn("block", block)
            .withColumn("other", F.explode(F.expr("sequence(0, place.blocks - 1)")))
            .select("text_id", "copies", "grams", F.col("places.bucket").alias("buckets"),
                    F.col("place.bucket").alias("bucket"), F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"),
                    F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0)
                    .otherwise(1).alias("side")))
    found = stored(sent.groupBy("bucket", "low", "high").applyInArrow(
        lambda table: verify_block(table, similarity), "text_id long, first_id long, links long"), "text-links")
    component = connected_components(found.select("text_id", "first_id"))
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    classes = (texts.join(links, "text_id", "left").join(component.withColumnRenamed("node", "text_id"), "text_id", "left")
               .select(*same, F.coalesce("component", "text_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = signed.select("doc_id", *same).distinct().join(classes, same, "left")
    if wordless_alike:
        wordless = signed.where("n_grams = 0").agg(F.min("doc_id").alias("wordless"))
        members = members.crossJoin(F.broadcast(wordless)).withColumn(
            "class_id", F.when(F.col("n_grams") == 0, F.col("wordless")).otherwise(F.col("class_id")))
    return (members
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each class stays.

    Texts without words, such as those that lost all their lines, are one class.
    """
    extra = near_duplicates(docs, similarity, wordless_alike=True).where("class_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored documents into classes of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
