"""Removes every byte of a long string that the corpus already holds earlier.

Documents are cut into overlapping fragments by content: the strings of
``LENGTH`` bytes whose smallest 24-byte gram hash is the same and which start
next to each other form a fragment, and that hash is its key.  Equal strings
have equal keys, so they meet in one shard, and a fragment whose key occurs once
needs no comparison at all.  Each shard sorts its suffixes by Larsson-Sadakane
refinement and measures common prefixes by Kasai's rule, both in NumPy.  A key
with more fragments than a shard holds is spread over as many shards as they
fill; what stays of it in each is compared once more across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from trafficscope.llm import words as w
from trafficscope.llm.bloom import BloomFilter
from trafficscope.llm.frames import stored
from trafficscope.sources.tables import read_table

LENGTH = 100
GRAM = 24
#: Grams in a string.
SPAN = LENGTH - GRAM + 1
#: Longest run of string starts in one fragment; long periodic texts have several.
MOST_STARTS = 2_000
#: Fragment bytes of one shard, and the fragments they stand for at most.
SHARD_BYTES = 6 << 20
SHARD_FRAGMENTS = SHARD_BYTES // (2 * LENGTH)
SLICE_BYTES = 1 << 18


def _loads(data: np.ndarray, dtype: str) -> np.ndarray:
    """The eight bytes from every position on as one integer."""
    return np.lib.stride_tricks.as_strided(data.view(), shape=(len(data) - 7, 8), strides=(1, 1)).view(dtype)[:, 0]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position on."""
    eight, factors = _loads(data, "<u8"), w.powers(5)
    h = eight[:-16] * factors[1] + (eight[8:-8] ^ (eight[8:-8] >> np.uint64(29))) * factors[2] + eight[16:] * factors[3]
    h = (h ^ (h >> np.uint64(32))) * factors[4]
    return h ^ (h >> np.uint64(29))


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``SPAN`` adjacent values."""
    width = 1
    while 2 * width <= SPAN:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (SPAN - width)], values[SPAN - width :])


def smallest_grams(texts: pa.Array) -> np.ndarray:
    """The key of a string once for each place where its gram stands, so that a text repeating itself counts twice."""
    data, _ = w.buffer(pc.fill_null(texts, ""))
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    grams = gram_hashes(np.ascontiguousarray(data))
    edge = np.zeros(SPAN - 1, np.uint64)
    return grams[grams == _slide(np.concatenate((edge, _slide(grams, np.minimum), edge)), np.maximum)]


def fragments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, row, first start, number of starts) of the fragments of each text, and all bytes."""
    data, offsets = w.buffer(pc.fill_null(texts, ""))
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.view(np.uint64), none, none, none, data
    data = np.ascontiguousarray(data)
    least = _slide(gram_hashes(data), np.minimum)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(least)]
    # a text ends one byte before the next one begins, with the blank that buffer() puts there
    inside = np.arange(len(least)) + LENGTH < offsets[row + 1]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(least)))
    if (size > MOST_STARTS).any():
        pieces = -(-size // MOST_STARTS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(begin, pieces) + nth * MOST_STARTS
        size = np.diff(np.append(begin, len(least)))
    count = np.diff(np.concatenate(([0], np.cumsum(inside)))[np.append(begin, len(least))])
    keep = count > 0
    begin, count = begin[keep], count[keep]
    return least[begin], row[begin], begin - offsets[row[begin]], count, data


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order: the suffix array.

    Larsson-Sadakane refinement: groups of suffixes with equal prefixes are
    sorted by the group of the suffix that follows the prefix, and only groups
    of more than one suffix are touched again.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    first = _loads(padded, ">u8")[:n].astype(np.uint64)
    order = np.argsort(first)
    value = first[order]
    new = np.ones(n, dtype=bool)
    new[1:] = value[1:] != value[:-1]
    rank = np.zeros(n + 1, dtype=np.int64)
    size = 8
    while True:
        # a group's number is the place of its first suffix; the end of the text comes first
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = start + 1
        single = new & np.append(new[1:], True)
        open_places = np.flatnonzero(~single)
        if not len(open_places):
            return order
        suffix = order[open_places]
        key = (start[open_places] << 32) | rank[np.minimum(suffix + size, n)]
        by = np.argsort(key)
        order[open_places], key = suffix[by], key[by]
        changed = np.ones(len(key), dtype=bool)
        changed[1:] = key[1:] != key[:-1]
        new[open_places] = changed
        size *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, begin: np.ndarray, end: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, how many bytes (up to ``most``) it shares with the one before it in ``order``.

    Kasai's rule, one step of all fragments at a time: the suffix after one
    that shares h bytes shares at least h - 1.
    """
    n = len(text)
    before = np.full(n, n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((text.astype(np.int16), np.full(most + 1, -1, np.int16)))
    shared = np.zeros(n, dtype=np.int16)
    at, stop, h = begin.copy(), end.copy(), np.zeros(len(begin), dtype=np.int64)
    while len(at):
        other = before[at]
        same = (h < most) & (other < n) & (padded[at + h] == padded[np.minimum(other + h, n + most)]) & (at + h < n)
        h += same
        done = ~same
        shared[at[done]] = h[done]
        at += done
        h = np.where(done, np.maximum(h - 1, 0), h)
        left = at < stop
        if not left.all():
            at, stop, h = at[left], stop[left], h[left]
    return shared


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of set flags within one owner."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]]))
    return at[np.concatenate(([0], cut + 1))], at[np.append(cut, len(at) - 1)]


def later_copies(key: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, content: pa.Array,
                 frequent: np.ndarray) -> tuple:
    """Spans of one shard that hold later copies, and the strings of frequent keys that remain.

    Spans are (doc, first byte, end byte); strings are (hash, doc, start).
    """
    order = np.lexsort((start, doc))
    key, doc, start, count = key[order], doc[order], start[order], count[order]
    data, offsets = w.buffer(content.take(pa.array(order)))
    begin, end = offsets[:-1], offsets[1:] - 1
    _, first, same = np.unique(w.span_hashes(data, begin, end), return_index=True, return_inverse=True)
    copy = first[same] != np.arange(len(key))
    spans = [(doc[copy], start[copy], start[copy] + count[copy] + LENGTH - 1)]
    # of the distinct fragments, compare those whose key has several, or that repeat their own gram
    distinct = np.flatnonzero(~copy)
    here = np.zeros(len(data), dtype=bool)
    if len(data) >= LENGTH:
        grams = gram_hashes(np.ascontiguousarray(data))
        here[: len(grams)] = grams == np.repeat(key, np.diff(offsets))[: len(grams)]
    own = np.diff(np.concatenate(([0], np.cumsum(here)))[offsets])
    _, group, size = np.unique(key[distinct], return_inverse=True, return_counts=True)
    hot = np.isin(key[distinct], frequent)
    distinct = distinct[(size[group] > 1) | (own[distinct] > 1) | hot]
    none = np.zeros(0, np.int64)
    strings = none.view(np.uint64), none, none
    if len(distinct):
        length = end[distinct] - begin[distinct]
        to = np.concatenate(([0], np.cumsum(length)))
        text = data[np.repeat(begin[distinct] - to[:-1], length) + np.arange(to[-1])]
        owner = np.repeat(np.arange(len(distinct)), length)
        suffixes = suffix_order(text)
        shared = common_prefixes(text, suffixes, to[:-1], to[1:], LENGTH)
        interval = np.cumsum(shared[suffixes] < LENGTH)
        whole = np.arange(len(text)) + LENGTH <= to[owner + 1]
        valid = whole[suffixes]
        earliest = np.full(interval[-1] + 1, len(text))
        np.minimum.at(earliest, interval[valid], suffixes[valid])
        later = np.zeros(len(text), dtype=bool)
        later[suffixes[valid]] = earliest[interval[valid]] < suffixes[valid]
        shift = start[distinct] - to[:-1]
        a, b = _runs(later, owner)
        spans.append((doc[distinct][owner[a]], a + shift[owner[a]], b + shift[owner[b]] + LENGTH))
        stay = np.flatnonzero(whole & ~later & np.isin(key[distinct], frequent)[owner])
        if len(stay):
            strings = w.span_hashes(text, stay, stay + LENGTH), doc[distinct][owner[stay]], stay + shift[owner[stay]]
    return tuple(map(np.concatenate, zip(*spans))), strings


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte spans covered by strings of ``LENGTH`` bytes that also start earlier.

    Earlier means in a smaller doc_id, or before in the same text.  Spans may
    overlap.  Texts are UTF-8 bytes; null and short texts have no spans.  doc_id is
    an integer; rows with equal ids are copies of one document, and rows without an id
    take no part.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in w.chunks(batch.column(0), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(smallest_grams(texts).view(np.int64))], ["key"])

    counts = stored(docs.select("text").mapInArrow(keys, "key long").groupBy("key")
                    .agg(F.count(F.lit(1)).alias("fragments")).where("fragments > 1"), "fragment-keys")
    total = counts.agg(F.sum("fragments")).first()[0] or 0
    # keys that fill more than a shard; there are fewer of them than shards
    large = sorted((r["key"] % 2**64, -(-r["fragments"] // SHARD_FRAGMENTS))
                   for r in counts.where(F.col("fragments") > SHARD_FRAGMENTS).collect())
    frequent, parts = (np.array([r[i] for r in large], dtype=np.uint64) for i in (0, 1))
    repeated = BloomFilter(counts.select("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1), SLICE_BYTES):
                key, row, start, count, data = fragments(texts)
                keep = repeated.contains(key)
                key, row, start, count = key[keep], row[keep], start[keep], count[keep]
                _, offsets = w.buffer(pc.fill_null(texts, ""))
                size = count + LENGTH - 1
                to = np.concatenate(([0], np.cumsum(size)))
                content = data[np.repeat(offsets[row] + start - to[:-1], size) + np.arange(to[-1])]
                ids = np.asarray(batch.column(0))[at + row]
                among = np.append(parts, np.uint64(1))[np.where(np.isin(key, frequent), np.searchsorted(frequent, key), -1)]
                part = w.mix(ids.astype(np.uint64)) % among
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)), pa.array(part.astype(np.int64)), pa.array(ids), pa.array(start), pa.array(count),
                    pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(content)]),
                ], ["key", "part", "doc_id", "start", "starts", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if table is None:
            return
        column = lambda name: np.asarray(table[name])
        (doc, start, stop), (string, owner, at) = later_copies(
            column("key").view(np.uint64), column("doc_id"), column("start"), column("starts"),
            table["content"].combine_chunks(), frequent)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(stop), pa.nulls(len(doc), pa.int64())],
                                         ["doc_id", "start", "stop", "string"])
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(at), pa.array(at + LENGTH), pa.array(string.view(np.int64))],
                                         ["doc_id", "start", "stop", "string"])

    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total * 1.4 * LENGTH // SHARD_BYTES) + 1)
    found = stored(docs.mapInArrow(cut, "key long, part long, doc_id long, start long, starts long, content binary")
                   .repartition(shards, "key", "part")
                   .mapInArrow(compare, "doc_id long, start long, stop long, string long"), "copied-spans")
    strings = found.where("string IS NOT NULL")
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    across = (strings.join(earliest.where("n > 1"), "string")
              .where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", "stop"))
    return found.where("string IS NULL").select("doc_id", "start", "stop").unionByName(across)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every document.

    ``spans`` lists the removed stretches of bytes, maximal and in order, and
    ``kept`` holds the remaining bytes, which may split a character.  Repeated rows
    lose the same bytes, and rows without an id none.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    # both lists keep the order of their rows, so their items belong together

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1)):
                size, removed, kept = [], [], []
                for i, text in enumerate(texts.cast(pa.binary()).to_pylist(), at):
                    text = text or b""
                    start, stop = (np.array(batch.column(c)[i].as_py() or [], dtype=np.int64) for c in (2, 3))
                    order = np.argsort(start)
                    start, reach = start[order], np.maximum.accumulate(stop[order]) if len(stop) else stop
                    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else np.zeros(0, int)
                    first, last = start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist() if len(start) else []
                    size.append(len(text))
                    removed.append([{"start": a, "stop": b} for a, b in zip(first, last)])
                    kept.append(b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(size, pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each stored document without the strings that an earlier one has."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
