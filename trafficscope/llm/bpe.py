"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text machine.

A token may only be written once no later character can change it.  How many
characters must be seen for that, the *lookahead*, follows from the merge list:
a merge fails to happen only if an earlier-ranked merge takes its last symbol
away, which in turn may be prevented by a still earlier one, and so on.  Ranks
fall along such a chain, so its longest extent in characters is finite and is
found in one pass over the merges.  Long words are encoded in windows of fixed
size: tokens that end at least the lookahead before the window's end are final.

Works with ``tokenizers`` JSON files of byte-level BPE models.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from trafficscope.llm import words as w
from trafficscope.sources.tables import read_table

WORDS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The split of ``word_bpe_49k.json``, and the same for the standard library's faster matcher.
#: They differ only for the characters of ``RARE``: numbers that aren't decimal digits, and separators.
LOWER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
FAST_LOWER_PATTERN = r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\s\w]|_)+"
RARE = regex.compile(r"[\p{Nl}\p{No}\x1c-\x1f]")
SEPARATOR = re.compile(r"[\x1c-\x1f]")
KNOWN_WORDS = 600_000
KNOWN_WORD_LENGTH = 40
SLICE_BYTES = 1 << 20


@functools.lru_cache(maxsize=1)
def newer_characters() -> re.Pattern:
    """Matches characters that vocabularies may know and Python's own tables not yet.

    Every library has character tables of its own age, so texts with such characters are
    lower-cased and split by the tokenizer library.  Beyond the first 65,536 characters,
    where most of them lie, every one counts, which keeps the pattern short and fast.
    """
    known = regex.compile(r"\P{Cn}")
    newer = [chr(c) for c in range(0xD800) if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    return re.compile("[" + "".join(newer) + "\U00010000-\U0010FFFF]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length) -> int:
    """Characters beyond a token's end that decide whether it is final.

    ``length(symbol)`` is a symbol's length in characters.
    """
    made_by: dict[str, tuple[int, str]] = {}
    ranks: dict[str, list[int]] = {}  # of the merges that take a symbol as their left part
    reach: dict[str, list[int]] = {}  # the farthest any of them looks, so far
    most = 0
    for rank, (left, right) in enumerate(merges):
        need, symbol, until = 0, right, rank
        while True:  # the symbols at the right edge of `right`, each until the merge that uses it up
            at = bisect_left(ranks.get(symbol, ()), until)
            need = max(need, reach[symbol][at - 1] if at else 0)
            if symbol not in made_by:
                break
            until, symbol = made_by[symbol]
        made_by.setdefault(left + right, (rank, right))
        total = length(right) + need
        most = max(most, total)
        ranks.setdefault(left, []).append(rank)
        reach.setdefault(left, []).append(max(total, reach[left][-1] if left in reach and reach[left] else 0))
    return most


class _KnownWords(dict):
    """Encoded words; a missing one is encoded, and kept if it is short."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.fromiter(self.encode(word), dtype="<u4").tobytes()
        if len(word) <= KNOWN_WORD_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Transducer:
    """Encoder and decoder of one tokenizer file; ``spec`` is the file's JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {m: i for i, m in enumerate(merges)}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.bytes = byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"] or {"type": ""}])]
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        self.pattern = regex.compile(splits[0] if splits else WORDS_PATTERN)
        self.fast = re.compile(FAST_LOWER_PATTERN) if self.pattern.pattern == LOWER_PATTERN else self.pattern
        self.lookahead = sufficient_lookahead(merges, lambda s: len(s.removesuffix(self.suffix)) if self.suffix else len(s))
        self.window = 2 * self.lookahead + max(map(len, self.vocab))
        self.newer = newer_characters()
        self.library_split = Split(Regex(self.pattern.pattern), "removed", invert=True)
        self.words = _KnownWords(self.encode_word)
        self.joined_by_blanks = spec["decoder"] is None
        texts = {i: t for t, i in (self.vocab | added).items()}
        of = {c: b for b, c in enumerate(self.bytes)}
        self.pieces = [
            t.encode() if self.joined_by_blanks or t in added else bytes(of[c] for c in t)
            for t in (texts.get(i, "") for i in range(max(texts) + 1))]

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short run of symbols, lowest rank first, then leftmost."""
        rank, last = self.ranks.get, len(self.ranks)
        pairs = [rank(p, last) for p in zip(symbols, symbols[1:])]
        while pairs:
            best = min(pairs)
            if best == last:
                break
            i = pairs.index(best)
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank((symbols[i - 1], joined), last)
            if i < len(pairs):
                pairs[i] = rank((joined, symbols[i + 1]), last)
        return symbols

    def split(self, text: str) -> list[str]:
        """The words of a normalised text."""
        if not text.isascii() and self.newer.search(text):
            return [word for word, _ in self.library_split.pre_tokenize_str(text)]
        exact = (SEPARATOR if text.isascii() else RARE).search(text)
        return (self.pattern if exact else self.fast).findall(text)

    def encode_word(self, word: str) -> Iterator[int]:
        """Ids of one word of any length, in memory that doesn't grow with it."""
        if len(word) <= KNOWN_WORD_LENGTH:
            symbols = [self.bytes[b] for b in word.encode()]
            symbols[-1] += self.suffix
            return map(self.vocab.__getitem__, self.merge(symbols))
        return self.encode_long_word(word)

    def encode_long_word(self, word: str) -> Iterator[int]:
        characters = (self.bytes[b] for part in (word[i : i + 4096] for i in range(0, len(word), 4096))
                      for b in part.encode())
        symbols: list[str] = []
        ended = False
        while not ended or symbols:
            while not ended and len(symbols) <= self.window:
                if (c := next(characters, None)) is None:
                    ended = True
                    if symbols:
                        symbols[-1] += self.suffix
                else:
                    symbols.append(c)
            head = len(symbols) if ended else self.window
            done = 0
            for token in self.merge(symbols[:head]):
                size = len(token.removesuffix(self.suffix)) if self.suffix else len(token)
                if not ended and done + size > head - self.lookahead:
                    break
                done += size
                yield self.vocab[token]
            del symbols[:done]

    def normalise(self, text: str) -> str:
        for step in self.steps:
            if step == "NFC" and not text.isascii():
                text = unicodedata.normalize("NFC", text)
            elif step == "Lowercase":  # letter by letter: a final sigma is no exception
                newer = not text.isascii() and self.newer.search(text)
                text = Lowercase().normalize_str(text) if newer else text.replace("Σ", "σ").lower()
        return text

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split_added.split(text) if self.split_added else [text]
        return b"".join(
            self.added[part] if i % 2 else b"".join(map(self.words.__getitem__, self.split(self.normalise(part))))
            for i, part in enumerate(parts))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a stream of ids, piece by piece.

        The state is the unfinished character: at most three bytes wait for the rest.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        between, blank = b"", b" " if self.joined_by_blanks else b""
        block: list[bytes] = []
        for i in ids:
            block.append(self.pieces[i])
            if len(block) == 4096:
                yield machine.decode(between + blank.join(block))
                block, between = [], blank
        yield machine.decode(between + blank.join(block) if block else b"", final=True)


@functools.lru_cache(maxsize=2)
def transducer(spec: str) -> Transducer:
    return Transducer(spec)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids of every whole text and the text they decode to.

    ``ids`` packs little-endian unsigned 32-bit integers.  A null text counts
    as empty and gives no ids.  Repeated rows are encoded alike, and further
    columns are ignored.  The driver reads the tokenizer file at ``path``.
    """
    with open(path, encoding="utf-8") as file:
        spec = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = transducer(spec)
        for batch in batches:
            for at, texts in w.chunks(batch.column(1), SLICE_BYTES):
                ids = [t.encode(text) for text in pc.fill_null(texts, "").to_pylist()]
                decoded = ["".join(t.decode(np.frombuffer(i, "<u4").tolist())) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, to compare tokenisations cheaply."""
    return encoded.select(
        "doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every stored document with the lower-casing word vocabulary."""
    return token_digests(encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
