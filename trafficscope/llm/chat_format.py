"""Formats conversations as token ids with a loss mask, ready for fine-tuning.

Every turn's text is encoded on its own and put between the ids of its role's
markers.  Markers have ids of their own behind the vocabulary, which no text
encodes to.  Text that spells a marker gets a backslash after the marker's first
character (and one more if it already has some), so that the markers also stay
unambiguous once the ids are written out as text; reading takes it out again.

Turns are encoded where they lie, before any shuffle.  A conversation is laid out
in blocks of ``BLOCK_TURNS`` turns, one row each, so that one with very many
turns spreads over the tasks; nearly all fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from trafficscope.llm.bpe import Transducer, transducer

#: What opens and closes the text of a turn, by role.
ROLE_MARKERS = {
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    "system": ("[SYS]", "[/SYS]"),
}
#: Any other role is spelled out: opening marker, role, separator, text, closing marker.
OTHER_ROLE = ("[ROLE]", "[/ROLE]", "[END]")
MARKERS = [m for pair in ROLE_MARKERS.values() for m in pair] + list(OTHER_ROLE)
LEARNT_ROLE = "assistant"

BLOCK_TURNS = 1_000
ROW_TOKENS = 4 << 20


class ChatTokens:
    """Token ids of turns in one vocabulary, and back."""

    def __init__(self, spec: str):
        self.vocabulary: Transducer = transducer(spec)
        self.first_marker = len(self.vocabulary.pieces)
        self.ids = {m: self.first_marker + i for i, m in enumerate(MARKERS)}
        self.roles = {self.ids[opens]: role for role, (opens, _) in ROLE_MARKERS.items()}
        # Special tokens of the vocabulary are control strings as well.
        rests = "|".join(regex.escape(m[1:]) for m in [*MARKERS, *self.vocabulary.added])
        firsts = "".join(sorted({regex.escape(m[0]) for m in [*MARKERS, *self.vocabulary.added]}))
        self.spelled = regex.compile(rf"(?<=[{firsts}])(\\*+)(?={rests})")
        self.escaped = regex.compile(rf"(?<=[{firsts}])\\(\\*+)(?={rests})")

    def escape(self, text: str) -> str:
        return self.spelled.sub(r"\\\1", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.vocabulary.encode(self.escape(text)), "<u4").astype(np.int32)

    def written(self, ids: np.ndarray) -> str:
        """Ids without markers as the text they stand for in the formatted conversation."""
        return "".join(self.vocabulary.decode(ids.tolist()))

    def turn(self, role: str, text: str) -> tuple[np.ndarray, int]:
        """The ids of one turn, and the position of its text among them; one marker follows the text."""
        opens, closes = ROLE_MARKERS.get(role, (None, OTHER_ROLE[2]))
        head = [self.ids[opens]] if opens else [self.ids[OTHER_ROLE[0]], *self.encode(role), self.ids[OTHER_ROLE[1]]]
        return np.concatenate((head, self.encode(text), [self.ids[closes]])).astype(np.int32), len(head)

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in a row of ids."""
        marks = np.flatnonzero(ids >= self.first_marker).tolist()
        while marks:
            start, end = marks[0], marks[1]
            role = self.roles.get(int(ids[start]))
            if role is None:
                role = self.unescape(self.written(ids[start + 1 : end]))
                start, end = end, marks[2]
                del marks[0]
            yield role, self.unescape(self.written(ids[start + 1 : end]))
            del marks[:2]

    def text(self, ids: np.ndarray) -> str:
        """The formatted conversation as text, markers included."""
        marks = np.flatnonzero(ids >= self.first_marker)
        parts = [self.written(ids[: marks[0]] if len(marks) else ids)]
        for start, end in zip(marks.tolist(), [*marks[1:].tolist(), len(ids)]):
            parts += MARKERS[ids[start] - self.first_marker], self.written(ids[start + 1 : end])
        return "".join(parts)


def loss_mask(sizes: np.ndarray, text_at: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """True for the text tokens of learnt turns, from the turns' sizes and the positions of their texts.

    Prefix sums over the sizes place the turns; where a learnt text begins the mask rises
    by one and where it ends it falls, so its prefix sums mark what lies between.
    """
    ends = np.cumsum(sizes)
    steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=np.int8)
    np.add.at(steps, (ends - sizes + text_at)[learnt], 1)
    np.add.at(steps, (ends - 1)[learnt], -1)
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, list]]:
    """Turns that belong in one row: those of a block, in rows of about ``ROW_TOKENS`` tokens."""
    block, piece, tokens, turns = None, 0, 0, []
    for batch in batches:
        for conv_id, number, ids, text_at, learnt in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and (block != (conv_id, number) or tokens >= ROW_TOKENS):
                yield block, piece, turns
                piece, tokens, turns = piece + 1 if block == (conv_id, number) else 0, 0, []
            block = conv_id, number
            turns.append((np.frombuffer(ids, "<i4"), text_at, learnt))
            tokens += len(ids) // 4
    if turns:
        yield block, piece, turns


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, block, piece, n_turns, ids, loss_mask): conversations as token ids.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.  A
    conversation's rows follow each other by ``block`` and ``piece``; it has one row
    unless it holds over ``BLOCK_TURNS`` turns or very long ones.  Null text and null
    role count as empty, turns without number come last, turns with equal numbers are
    ordered by their tokens, and repeated rows are turns of their own.  Turns with a
    null conv_id form one conversation.  Further columns are ignored; an empty table
    gives no rows.  The tokenizer must be a byte-level one, which keeps every character.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatTokens(spec)
        for batch in batches:
            roles, texts = (pc.fill_null(c, "").to_pylist() for c in batch.columns[2:])
            ids, text_at = zip(*map(chat.turn, roles, texts)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(text_at, pa.int32()),
                 pa.array([r == LEARNT_ROLE for r in roles], pa.bool_())],
                ["conv_id", "turn", "ids", "text_at", "learnt"])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv_id, block), piece, turns in _layouts(batches):
            ids, text_at, learnt = zip(*turns)
            mask = loss_mask(np.array([len(i) for i in ids]), np.array(text_at), np.array(learnt))
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], id_field), pa.array([block], pa.int64()), pa.array([piece], pa.int32()),
                 pa.array([len(turns)], pa.int64()), pa.array([np.concatenate(ids)], pa.list_(pa.int32())),
                 pa.array([mask], pa.list_(pa.bool_()))],
                ["conv_id", "block", "piece", "n_turns", "ids", "loss_mask"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    id_field = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    encoded = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").mapInArrow(
        encode, f"conv_id {id_type}, turn long, ids binary, text_at int, learnt boolean")
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    return (encoded.withColumn("block", block).repartition("conv_id", "block")
            .sortWithinPartitions("conv_id", "block", F.asc_nulls_last("turn"), "ids")
            .select("conv_id", "block", "ids", "text_at", "learnt")
            .mapInArrow(lay_out, f"conv_id {id_type}, block long, piece int, n_turns long, ids array<int>, "
                                 "loss_mask array<boolean>"))


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations hold, read back from their ids and masks, as counts and digests.

    Per conversation: its turns with the digest of their roles and texts, the characters
    and digest of all text under the loss mask, and the characters of the formatted text.
    A digest runs through the conversation in order, one row in memory at a time.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatTokens(spec)
        current, sums, digests = None, None, None
        for batch in batches:
            done = []
            for i, conv_id in enumerate(batch.column(0).to_pylist()):
                if sums is None or conv_id != current:
                    if sums is not None:
                        done.append((current, *sums, *(d.hexdigest() for d in digests)))
                    current, sums, digests = conv_id, [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
                ids = batch.column(1)[i].values.to_numpy(zero_copy_only=False)
                mask = batch.column(2)[i].values.to_numpy(zero_copy_only=False)
                for role, text in chat.turns(ids):
                    sums[0] += 1
                    digests[0].update(f"{role}\n{text}\n".encode())
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
                for start, end in edges.reshape(-1, 2).tolist():
                    text = chat.unescape(chat.written(ids[start:end]))
                    sums[1] += len(text)
                    digests[1].update(text.encode())
                sums[2] += len(chat.text(ids))
            yield result(done)
        if sums is not None:
            yield result([(current, *sums, *(d.hexdigest() for d in digests))])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        types = [id_field, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [
            "conv_id", "n_turns", "loss_chars", "formatted_chars", "turns_sha256", "loss_sha256"])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    id_field = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    rows = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "piece")
            .select("conv_id", "ids", "loss_mask"))
    return rows.mapInArrow(read, f"conv_id {id_type}, n_turns long, loss_chars long, formatted_chars long, "
                                 "turns_sha256 string, loss_sha256 string").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
