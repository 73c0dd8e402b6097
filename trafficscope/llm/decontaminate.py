"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a name or a unit after a number turns into a
typed placeholder, whose value is kept aside as a slot.  Windows of template
words are joined by hash.  Along each alignment of an item with a document the
slots must agree: one value of the item always stands for one value of the
document.  Alignments that together cover enough of the item's windows are a leak.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficscope.llm import words as w
from trafficscope.llm.bloom import BloomFilter
from trafficscope.llm.frames import stored
from trafficscope.sources.tables import read_table

WINDOW = 8
#: Share of an item's windows that a document must contain.
COVERAGE = 0.5
#: A window goes on until it has so many ordinary words, so that it says something.
LEAST_WORDS = 4
SLICE_BYTES = 1 << 19

UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms tonne tonnes
ounce ounces pound pounds ml cl l litre litres liter liters gallon gallons second seconds minute minutes hour hours
day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees watt watts
volt volts joule joules meter meters metre metres""".split()

_UPPER = np.zeros(256, dtype=bool)
_UPPER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[[*b"0123456789"]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[*b".!?:;\n\"|"]] = True
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _unit_hashes() -> np.ndarray:
    return np.sort(w.words(pa.array([" ".join(UNITS)])).hash)


def templates(texts: pa.Array, units: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(template word, slot value or 0, row, first word, free) of each template word, for every reading of the texts.

    A name is a capitalised word; words in capitals throughout are ordinary
    words.  The first word of a sentence may be either, so one reading takes it
    as an ordinary word and one as a name.  A further reading, the first, has
    all words as they are.  Runs of one placeholder become one word.  A slot is free if its value may differ from that of equal slots: at
    the start of a sentence, where an ordinary word may stand, and at the end
    of a text, where a run may go on in another text.
    """
    texts = w.clean(texts)
    lower = w.words(texts)
    data, _ = w.buffer(texts)
    start, end = w.bounds(data)
    if not len(start):
        return
    new_row = np.ones(len(start), dtype=bool)
    new_row[1:] = lower.row[1:] != lower.row[:-1]
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    opens = new_row.copy()
    opens[1:] |= stops[start[1:]] > stops[end[:-1]]
    digits = np.concatenate(([0], np.cumsum(_DIGITS[data])))
    number = digits[end] - digits[start] == end - start
    second = data[np.minimum(start + 1, len(data) - 1)]
    capital = _UPPER[data[start]] & (end - start > 1) & ~_UPPER[second]
    unit = np.zeros(len(start), dtype=bool)
    after = np.flatnonzero(number[:-1] & ~new_row[1:]) + 1
    unit[after] = np.isin(lower.hash[after], units)
    none = np.zeros(len(start), dtype=bool)
    yield lower.hash, none.astype(np.uint64), lower.row, np.arange(len(start)), none
    for name in (capital & ~opens, capital):
        word = np.select([number, unit, name], [NUMBER, UNIT, NAME], lower.hash)
        slot = np.where(number | unit | name, lower.hash, np.uint64(0))
        first = new_row | (name & opens)
        first[1:] |= (word[1:] != word[:-1]) | (slot[1:] == 0)
        head = np.flatnonzero(first)
        free = (name & opens)[head]
        free[np.append(new_row[head][1:], True)] = True
        yield word[head], np.add.reduceat(slot, head), lower.row[head], head, free


def _windows(word: np.ndarray, slot: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(hash, first, end) of the windows of ``size`` words, or of more if fewer than ``LEAST_WORDS`` are ordinary."""
    ordinary = np.flatnonzero(slot == 0)
    last = np.searchsorted(ordinary, np.arange(len(word))) + LEAST_WORDS - 1
    end = np.append(ordinary, len(word))[np.minimum(last, len(ordinary))] + 1
    end = np.maximum(end, np.arange(len(word)) + size)
    first = np.flatnonzero(end <= len(word))
    first = first[row[end[first] - 1] == row[first]]
    end = end[first]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(word * w.powers(len(word)))))
    return w.mix((sums[end] - sums[first]) * w.powers(len(word) + 1, inverse=True)[first]), first, end


def _short_windows(word: np.ndarray, row: np.ndarray, size: int, whole: bool) -> tuple[np.ndarray, ...]:
    """(hash, first, end) of the runs of ``size`` words, or only of those that are a ``whole`` text."""
    window, first = w.windows(word, row, size)
    if whole:
        only = np.bincount(row)[row[first]] == size
        window, first = window[only], first[only]
    return w.mix(window + np.uint64(size)), first, first + size


def template_windows(docs: DataFrame, size: int, only: BloomFilter | None = None, short: Iterable[int] = ()) -> DataFrame:
    """(id, reading, start, word, length, window, slots) of every window of ``size`` template words, from (id, text).

    ``start`` counts template words and ``word`` the words of the text.
    ``slots`` holds the values of the window's placeholders in order.  A window
    with many placeholders is longer.  With ``only``, the windows that it
    excludes are left out, and runs of as many words as ``short`` lists are
    windows too.  Without it, a text of fewer than ``size`` words is one window,
    and every free slot has a value of its own.
    """
    units = _unit_hashes()
    short = tuple(range(1, size) if only is None else short)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1), SLICE_BYTES):
                for reading, (word, slot, row, head, free) in enumerate(templates(texts, units)):
                    found = [_windows(word, slot, row, size)]
                    if reading == 0:
                        found += [_short_windows(word, row, n, only is None) for n in short]
                    window, first, end = map(np.concatenate, zip(*found))
                    window = w.mix(window + np.uint64(reading))
                    if only is None:
                        own = np.flatnonzero(free & (slot != 0))
                        slot[own] = w.mix(slot[own] + own.astype(np.uint64))
                    else:
                        hit = only.contains(window)
                        window, first, end = window[hit], first[hit], end[hit]
                    # the slots of all windows in one list: placeholders from each window's first to its last
                    filled = np.flatnonzero(slot)
                    low, high = np.searchsorted(filled, first), np.searchsorted(filled, end)
                    offsets = np.concatenate(([0], np.cumsum(high - low)))
                    pick = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
                    begin = np.searchsorted(row, np.arange(len(texts)))[row[first]]
                    yield pa.RecordBatch.from_arrays([
                        pc.take(batch.column(0), pa.array(at + row[first])),
                        pa.array(np.full(len(first), reading, dtype=np.int32)),
                        pa.array((first - begin).astype(np.int64)), pa.array((head[first] - head[begin]).astype(np.int64)),
                        pa.array((end - first).astype(np.int64)), pa.array(window.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(slot[filled[pick]].view(np.int64))),
                    ], ["id", "reading", "start", "word", "length", "window", "slots"])

    id_type = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {id_type}, reading int, start long, word long, length long, window long, slots array<long>")


def _with_neighbours(alignments: DataFrame) -> DataFrame:
    """``alignments`` with the windows that others nearby add, as far as their slots agree.

    Words put into a copy or left out of it split it into several alignments.
    They begin no further apart than the item is long.
    """
    near = (Window.partitionBy("doc_id", "item_id", "reading").orderBy(F.col("begin") / F.col("size"))
            .rangeBetween(-1, 1))
    agree = F.expr("""filter(others, o -> NOT exists(o.slots, a -> exists(slots, b ->
                      a.item_slots = b.item_slots AND a.slots <> b.slots)))""")
    return (alignments.withColumn("others", F.collect_list(F.struct("starts", "slots")).over(near))
            .withColumn("starts", F.array_distinct(F.flatten(agree["starts"]))).drop("others"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, start, windows, coverage) for each place where a document contains a benchmark item.

    ``start`` is the word of the document where the item would begin.
    Items with fewer than ``WINDOW`` words match where all their words stand in a
    row, unchanged.  Null or empty texts never match.  Repeated rows are reported once; further columns are ignored.
    """
    items = stored(template_windows(benchmark.select("item_id", "text").distinct(), WINDOW)
                   .toDF("item_id", "reading", "item_start", "item_word", "length", "window", "item_slots"), "benchmark-windows")
    short = [r["length"] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    found = template_windows(docs.select("doc_id", "text"), WINDOW, BloomFilter(items.select("window")), short)
    hits = (found.drop("reading", "length").withColumnRenamed("id", "doc_id").join(items, "window")
            .select("doc_id", "item_id", "reading", (F.col("start") - F.col("item_start")).alias("begin"), "item_start",
                    (F.col("word") - F.col("item_word")).alias("place"),
                    F.arrays_zip("item_slots", "slots").alias("slots")))
    size = items.groupBy("item_id", "reading").agg(F.count_distinct("item_start").alias("size"))
    # an item value that stands for two document values breaks the alignment
    alignments = stored(hits.groupBy("doc_id", "item_id", "reading", "begin")
                        .agg(F.collect_set("item_start").alias("starts"), F.min_by("place", "item_start").alias("place"),
                             F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
                        .where(F.size(F.array_distinct("slots.item_slots")) == F.size("slots"))
                        .join(size, ["item_id", "reading"]), "alignments")
    # words as they are must all be there: a changed value is for the other readings to judge
    enough = F.size("starts") >= F.when(F.col("reading") == 0, F.col("size")).otherwise(coverage * F.col("size"))
    parts = alignments.where(~enough & (F.col("reading") > 0))
    leaks = alignments.where(enough).unionByName(_with_neighbours(parts).where(enough))
    # readings and neighbours that found the same copy
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(in_order) > F.col("size"), F.lit(True))
    windows = F.size("starts")
    return (leaks.select("doc_id", "item_id", F.struct((windows / F.col("size")).alias("coverage"), windows.cast("long").alias("windows"),
                                                       (-F.col("place")).alias("before")).alias("leak"),
                         "place", apart.cast("int").alias("apart"))
            .withColumn("copy", F.sum("apart").over(in_order))
            .groupBy("doc_id", "item_id", "copy").agg(F.max("leak").alias("leak"))
            .select("doc_id", "item_id", (-F.col("leak.before")).alias("start"), "leak.windows", "leak.coverage"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored documents that contain items of the benchmark."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
