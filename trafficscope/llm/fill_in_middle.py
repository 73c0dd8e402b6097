"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut at two of its units (a run of ASCII letters, or any other single
character) into prefix, middle and suffix, and the middle moves to the end
behind a marker.  Finding the n-th unit needs a count over the whole text.  To
count passages that many documents share only once, a rolling hash cuts texts
into chunks where their content says so, and a cache keeps each chunk's summary:
its units, its characters, and whether it begins and ends inside a run of
letters.  Summaries add up to the counts of the text, which lead to the one
chunk that holds a cut.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trafficscope.llm import words as w
from trafficscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"

HASH_BYTES = 32
CHUNK_BITS = 10  # a chunk has about 2**CHUNK_BITS bytes
LONGEST_CHUNK = 1 << 14
CACHE_BYTES = 64 << 20

_HASH_OF_BYTE = (w.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes inside a character of UTF-8
_KIND = bytes(ord("a") if b in _LETTERS else ord(" ") for b in range(256))
_IS_LETTER = np.frombuffer(_KIND, np.uint8) == ord("a")
_OPENS = ~np.isin(np.arange(256), list(_CONTINUATION))


class Summary(NamedTuple):
    """What the counts of a text need to know of one chunk."""

    units: int
    characters: int
    letter_first: bool
    letter_last: bool


def summarise(chunk: bytes) -> Summary:
    kinds = chunk.translate(_KIND, _CONTINUATION)
    runs = kinds.count(b" a") + kinds.startswith(b"a")
    return Summary(len(kinds) - kinds.count(b"a") + runs, len(kinds),
                   chunk[:1].isalpha(), chunk[-1:].isalpha())


class Summaries(dict):
    """Summaries by content; a chunk equals a cached one only if all its bytes do."""

    size = 0

    def __missing__(self, chunk: bytes) -> Summary:
        self.size += len(chunk)
        if self.size > CACHE_BYTES:
            self.clear()
            self.size = len(chunk)
        self[chunk] = summary = summarise(chunk)
        return summary


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the hash of the ``HASH_BYTES`` bytes before them begins with zeros."""
    rolling = _HASH_OF_BYTE[data]
    step = 1
    while step < HASH_BYTES:  # the hash of 2n bytes from those of n bytes
        rolling[step:] += rolling[:-step] << np.uint32(step)
        step *= 2
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def chunk_bounds(start: int, end: int, cuts: np.ndarray) -> list[int]:
    """Bounds of a text's chunks: cuts at least ``HASH_BYTES`` apart, and none farther apart than the limit."""
    first, last = np.searchsorted(cuts, (start + HASH_BYTES, end))
    bounds = [start]
    for cut in (*cuts[first:last].tolist(), end):
        if cut - bounds[-1] >= HASH_BYTES or cut == end:
            bounds.extend(range(bounds[-1] + LONGEST_CHUNK, cut, LONGEST_CHUNK))
            bounds.append(cut)
    return bounds


class Units:
    """The units of one text, counted chunk by chunk."""

    def __init__(self, text: bytes, bounds: list[int], summaries: Summaries):
        self.text, self.bounds = text, bounds
        self.units, self.characters, self.inside = [0], [0], [False]  # before each chunk
        for start, end in zip(bounds, bounds[1:]):
            s = summaries[text[start:end]]
            self.units.append(self.units[-1] + s.units - (self.inside[-1] and s.letter_first))
            self.characters.append(self.characters[-1] + s.characters)
            self.inside.append(s.letter_last)

    def end_of(self, n: int) -> tuple[int, int]:
        """Bytes and characters that the first ``n`` units take up."""
        if n == self.units[-1]:
            return len(self.text), self.characters[-1]
        at = bisect_right(self.units, n) - 1
        chunk = np.frombuffer(self.text, np.uint8, self.bounds[at + 1] - self.bounds[at], self.bounds[at])
        letter, opens = _IS_LETTER[chunk], _OPENS[chunk]
        unit = opens & ~(letter & np.concatenate(([self.inside[at]], letter[:-1])))
        inside = int(np.flatnonzero(unit)[n - self.units[at]])
        return self.bounds[at] + inside, self.characters[at] + int(np.count_nonzero(opens[:inside]))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): every document, most of them rearranged.

    ``n`` counts the units.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` (unchanged): ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of those suffix first.  Empty texts and texts
    that contain a marker are plain.  All draws depend on the seed and the doc_id
    alone, so repeated rows give equal results; a null id draws like an empty one and
    a null text counts as empty.  Further columns are ignored.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in batches:
            for at, texts in w.chunks(batch.column(1)):
                data, offsets = w.buffer(pc.fill_null(texts, b""))
                cuts = content_cuts(data)
                draws = batch.column(2).slice(at, len(texts)).to_pylist()
                rows = []
                for text, start, end, hashed in zip(texts.to_pylist(), offsets.tolist(), offsets[1:].tolist(), draws):
                    bounds = [b - start for b in chunk_bounds(start, end - 1, cuts)]  # a blank follows each text
                    h = [int(hashed[i : i + 8], 16) for i in range(0, 32, 8)]
                    rows.append(_rearranged(Units(text or b"", bounds, summaries), h, percent, suffix_first_percent))
                columns = zip(*rows)
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"), draw).mapInArrow(
        rearrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return rows.withColumn("output", F.col("output").cast("string"))


def _rearranged(units: Units, h: list[int], percent: int, suffix_first_percent: int) -> tuple:
    text, n = units.text, units.units[-1]
    if not text or h[2] % 100 >= percent or any(m.encode() in text for m in MARKERS):
        return n, "plain", None, None, text
    (a, prefix_chars), (b, until) = map(units.end_of, sorted((h[0] % (n + 1), h[1] % (n + 1))))
    p, s, m = (m.encode() for m in MARKERS)
    if h[3] % 100 < suffix_first_percent:
        form, parts = "spm", (s, text[b:], p, text[:a], m, text[a:b])
    else:
        form, parts = "psm", (p, text[:a], s, text[b:], m, text[a:b])
    return n, form, prefix_chars, until - prefix_chars, b"".join(parts)


def original_text(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, MARKERS)), -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def documents_with_missing_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every stored document, and give digests of the result and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"))
