"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The vocabulary holds the words whose presence differs most between toxic and
clean labelled documents.  Every document becomes a sparse TF-IDF vector over
it.  Labelled examples are kept in an inverted index cut into blocks of
examples; a query adds up each block's largest weights, visits the blocks in
falling order of that bound, and stops when no block can still beat the k-th
best cosine.  The result is exact.  Neighbours vote with weights that fall with
distance, and their ids are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.llm import words as w
from trafficscope.llm.frames import fold, sample, stored
from trafficscope.sources.tables import read_table

VOCABULARY = 1_000
EXAMPLES = 20_000
MIN_DOCUMENTS = 5
MIN_CHI2 = 30.0
NEIGHBOURS = 31
BLOCK = 4_096
THRESHOLD = 0.7


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and word: in how many toxic and in how many clean texts it occurs."""
    keys, toxic, clean = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def out():
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(clean)],
                                          ["word", "toxic", "clean"])

    for batch in batches:
        label = np.asarray(batch.column(1), dtype=np.int64)
        for at, texts in w.chunks(batch.column(0)):
            found = w.words(texts)
            order = np.lexsort((found.row, found.hash))
            h, row = found.hash[order], found.row[order]
            first = np.ones(len(h), dtype=bool)
            first[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
            is_toxic = label[at + row[first]]
            merged, where = np.unique(np.concatenate((keys, h[first])), return_inverse=True)
            toxic = np.bincount(where, np.concatenate((toxic, is_toxic)), len(merged)).astype(np.int64)
            clean = np.bincount(where, np.concatenate((clean, 1 - is_toxic)), len(merged)).astype(np.int64)
            keys = merged
            if len(keys) > 1_000_000:
                yield out()
                keys, toxic, clean = keys[:0], toxic[:0], clean[:0]
    yield out()


def learn_vocabulary(labelled: DataFrame) -> np.ndarray:
    """Hashes of at most ``VOCABULARY`` words that tell toxic from clean texts, by chi-squared.

    ``labelled`` has text and toxic (0 or 1, never null); all its rows count.
    """
    counts = (labelled.select("text", F.col("toxic").cast("long"))
              .mapInArrow(_word_documents, "word long, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return np.zeros(0, np.uint64)
    t, c = F.lit(float(totals["t"])), F.lit(float(totals["c"]))
    a, b = F.col("a"), F.col("b")
    chi2 = (t + c) * F.pow(a * (c - b) - b * (t - a), 2) / (t * c * (a + b) * F.greatest(t + c - a - b, F.lit(1.0)))
    # chi-squared can't exceed the number of labelled texts, so few of them need a lower bound
    least = min(MIN_CHI2, (totals["t"] + totals["c"]) / 4)
    best = (counts.where(a + b >= MIN_DOCUMENTS).withColumn("chi2", chi2).where(F.col("chi2") >= least)
            .orderBy(F.desc("chi2"), "word").limit(VOCABULARY).select("word").collect())
    return np.sort(np.array([r["word"] for r in best], dtype=np.int64).view(np.uint64))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, terms, counts): how often each vocabulary word occurs in the whole text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1)):
                found = w.words(texts)
                term = np.searchsorted(vocabulary, found.hash)
                hit = np.flatnonzero(np.append(vocabulary, np.uint64(0))[term] == found.hash)
                hit = hit[term[hit] < len(vocabulary)]
                pair, times = np.unique(found.row[hit] * (len(vocabulary) + 1) + term[hit], return_counts=True)
                row, term = np.divmod(pair, len(vocabulary) + 1)
                offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)),
                    pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ], ["doc_id", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many texts each vocabulary word occurs.  A task sends one row per word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    total = np.zeros(size)
    for term, n in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return total


class ExampleIndex:
    """Inverted index over labelled example vectors, with the largest weight of each term in each block."""

    def __init__(self, ids: list, labels: np.ndarray, vectors: list[tuple], idf: np.ndarray):
        self.idf, self.ids, self.labels = idf, ids, labels
        self.blocks = -(-len(ids) // BLOCK) or 1
        example = np.repeat(np.arange(len(ids)), [len(t) for t, _ in vectors])
        term = np.concatenate([np.asarray(t, np.int64) for t, _ in vectors] or [np.zeros(0, np.int64)])
        weight = np.concatenate([self.weights(t, n) for t, n in vectors] or [np.zeros(0)])
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order], weight[order], term[order]
        #: where the postings of a term in a block begin
        self.begin = np.searchsorted(term * self.blocks + self.example // BLOCK,
                                     np.arange(len(idf) * self.blocks + 1)).reshape(-1)
        self.most = np.zeros((len(idf), self.blocks))
        np.maximum.at(self.most, (term, self.example // BLOCK), self.weight)
        bare = np.array([not len(t) for t, _ in vectors], dtype=bool)
        #: share of toxic examples, of all and of those without any vocabulary word
        self.prior = (labels.sum() + 0.5) / (len(labels) + 1)
        self.bare = (labels[bare].sum() + self.prior) / (bare.sum() + 1)

    def weights(self, terms, counts) -> np.ndarray:
        v = (1 + np.log(np.asarray(counts, dtype=float))) * self.idf[np.asarray(terms, dtype=int)]
        return v / (np.sqrt((v * v).sum()) or 1.0)

    def nearest(self, terms, counts, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples; equal cosines rank by position."""
        q = self.weights(terms, counts)
        bound = q @ self.most[terms]
        best, cosine = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < cosine[-1] - 1e-12:
                break
            score = np.zeros(BLOCK)
            for t, x in zip(terms, q):
                a, b = self.begin[t * self.blocks + block], self.begin[t * self.blocks + block + 1]
                score[self.example[a:b] - block * BLOCK] += x * self.weight[a:b]
            hit = np.flatnonzero(score)
            if len(hit) > k:  # those that may be among the k best
                least = np.partition(score[hit], len(hit) - k)[len(hit) - k]
                hit = hit[score[hit] >= max(least, cosine[-1] if len(best) == k else 0.0) - 1e-11]
            best, cosine = np.append(best, hit + block * BLOCK), np.append(cosine, score[hit].round(12))
            keep = np.lexsort((best, -cosine))[:k]
            best, cosine = best[keep], cosine[keep]
        return best, cosine

    def score(self, terms, counts) -> tuple[float, list]:
        """Share of toxic votes, each weighted by the inverse distance, and the neighbours' ids."""
        if not len(terms) or not len(self.ids):
            return float(self.bare if len(self.ids) else self.prior), []
        best, cosine = self.nearest(terms, counts)
        vote = 1 / (1.05 - np.minimum(cosine, 1.0))
        return float((vote @ self.labels[best] + self.prior) / (vote.sum() + 1)), [self.ids[i] for i in best]


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs``, judged by its whole text.

    ``labels`` has doc_id and toxic; rows with a null label are left out.  At
    most ``EXAMPLES`` labelled documents (those with the lowest id hashes)
    choose the vocabulary and serve as neighbours; all documents give the
    document frequencies.  A text without any vocabulary word, such as an empty
    or null one, gets the toxic share of such examples.  Without labels every
    score is 0.5.  Repeated rows are scored alike, further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = stored(sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), EXAMPLES), "toxic-labels")
    vocabulary = learn_vocabulary(docs.join(F.broadcast(known), "doc_id"))
    vectors = stored(term_counts(docs, vocabulary), "term-counts")
    n = vectors.count()
    df = document_frequencies(vectors, len(vocabulary))
    examples = vectors.join(F.broadcast(known), "doc_id").orderBy("doc_id").collect()
    index = ExampleIndex([r["doc_id"] for r in examples], np.array([r["toxic"] for r in examples], dtype=float),
                         [(r["terms"], r["counts"]) for r in examples], np.log((n + 1) / (df + 1)) + 1)
    id_type = docs.schema["doc_id"].dataType
    ids_type = pa.list_(vectors.limit(0).toArrow().schema.field("doc_id").type)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                key = (*terms, -1, *counts)
                if key not in known:
                    if len(known) > 200_000:
                        known.clear()
                    known[key] = index.score(terms, counts)
                out.append(known[key])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], ids_type)],
                ["doc_id", "score", "evidence"])

    t = id_type.simpleString()
    return vectors.mapInArrow(score, f"doc_id {t}, score double, evidence array<{t}>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document for toxicity, learning from two thirds of the labelled ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
