"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, within
words) in falling order.  A document goes to the language whose profile is
nearest in out-of-place distance: the sum, over the document's own profile, of
how many places each n-grams lies from its place in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficscope.llm import words as w
from trafficscope.llm.frames import fold, sample
from trafficscope.sources.tables import read_table

PROFILE = 300
#: At most so many documents of known language make the profiles, those with the lowest id hashes.
TRAINING_ROWS = 40_000
#: Texts are counted in slices that stay in the processor's cache.
SLICE_BYTES = 1 << 19
UNKNOWN = "und"
_ROW = np.uint64(40)
_GRAM = np.uint64((1 << 40) - 1)
_HASH = np.uint64(24)
_FACTORS = w.powers(4)[1:]
_LETTERS_ONLY = np.array([c if chr(c).isalpha() or c >= 128 else 32 for c in range(256)], dtype=np.uint8)


def _ngrams(texts: pa.Array) -> np.ndarray:
    """Row (upper 24 bits) and 40-bit hash of every n-gram; words are padded with one blank."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\x00-\x7F]+", " ")
    data, offsets = w.buffer(pc.binary_join_element_wise(" ", letters, ""))
    data = _LETTERS_ONLY[data]
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64) << _ROW, np.diff(characters))
    letter = code != 32
    one = code * _FACTORS[0]
    two = one[:-1] + code[1:] * _FACTORS[1]
    three = two[:-1] + code[2:] * _FACTORS[2]
    # texts begin and end with a blank, so an n-gram with no inner blank lies in one text
    found = [(one, letter), (two, letter[:-1] | letter[1:]), (three, letter[1:-1])]
    return np.concatenate([row[: len(g)][keep] | (g[keep] >> _HASH) for g, keep in found])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[first], np.diff(np.append(first, len(keys)))


def _language_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and language: each n-gram's count."""
    totals: dict[str, tuple] = {}

    def out():
        for lang, (gram, count) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)),
                                              pa.array(count.astype(np.int64))], ["lang", "gram", "count"])

    for batch in batches:
        for lang in pc.unique(batch.column(1)).to_pylist():
            for _, texts in w.chunks(batch.column(0).filter(pc.equal(batch.column(1), lang)), SLICE_BYTES):
                gram, count = _counted(_ngrams(texts) & _GRAM)
                old = totals.get(lang, (gram[:0], count[:0]))
                both, where = np.unique(np.concatenate((old[0], gram)), return_inverse=True)
                totals[lang] = both, np.bincount(where, np.concatenate((old[1], count)), len(both))
        if sum(len(g) for g, _ in totals.values()) > 1_000_000:
            yield from out()
            totals.clear()
    yield from out()


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, counted over all rows of (text, lang)."""
    counts = (labelled.where("lang IS NOT NULL").select("text", "lang")
              .mapInArrow(_language_ngrams, "lang string, gram long, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    profiles: dict[str, list] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, dtype=np.uint64) for lang, grams in profiles.items()}


class Profiles:
    """Places of the n-grams in every language's profile, ready for batches of texts."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
        self.places = np.full((len(self.languages), len(self.grams)), -1)
        for i, lang in enumerate(self.languages):
            self.places[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest language for each text (-1 without letters), and 1 - distance / worst distance."""
        keys, count = _counted(_ngrams(texts))
        row = (keys >> _ROW).astype(np.int64)
        # by row, falling count, then the hash order that `keys` is in already
        order = np.argsort((row << 32) - np.minimum(count, (1 << 32) - 1), kind="stable")
        begin = np.searchsorted(row, np.arange(len(texts)))
        place = np.arange(len(keys)) - begin[row]
        top = place < self.size
        place, row, gram = place[top], row[top], (keys & _GRAM)[order[top]]
        size = np.bincount(row, minlength=len(texts))
        at = np.minimum(np.searchsorted(self.grams, gram), max(len(self.grams) - 1, 0))
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        known = self.grams[at] == gram
        distance = np.stack([
            np.bincount(row, np.where(known & (p[at] >= 0), np.minimum(abs(p[at] - place), self.size), self.size),
                        len(texts)) for p in self.places])
        best = distance.argmin(axis=0)
        score = 1 - distance.min(axis=0) / np.maximum(size * self.size, 1)
        return np.where(size > 0, best, -1), np.where(size > 0, score, 0.0)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, judged by its whole text.

    ``labelled`` has doc_id and lang; ``TRAINING_ROWS`` bounds how many of its
    documents are learnt from.  Texts that are null or have no letters, and all
    texts when nothing is labelled, get ``und`` and 0.  Equal distances go
    to the language first in the alphabet.  Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = sample(labelled.where("lang IS NOT NULL").select("doc_id", "lang"), TRAINING_ROWS)
    profiles = Profiles(learn_profiles(docs.join(F.broadcast(known), "doc_id")))
    names = pa.array([*profiles.languages, UNKNOWN], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in w.chunks(batch.column(1), SLICE_BYTES):
                best, score = profiles.classify(texts)
                # combining marks count in n-grams, but marks alone, as in emoji, are no language
                spoken = np.asarray(pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL"), dtype=bool)
                best, score = np.where(spoken, best, -1), np.where(spoken, score, 0.0)
                lang = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lang, pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every stored document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
