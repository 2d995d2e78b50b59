"""Packing token sequences of texts into training windows of fixed length, almost without padding.

Each partition keeps a fixed number of windows open. A text's last piece goes
into the open window it fits best. When it fits none and no more may be
opened, the fullest window takes as much of it as it has room for and is
emitted. So memory stays bounded, and a text is cut only where that saves
padding. What is left open at the end is merged, first within the partition,
then across partitions, and the very rest goes into windows whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written
from hourcast.llm.tokens import encode_text

END_ID = 1
WINDOW = 2048
MERGED_TOGETHER = 512
PIECES = "id long, start long, tokens binary, text_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    id: int | None
    start: int
    tokens: np.ndarray
    text_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(tokens=self.tokens[:size]), self._replace(start=self.start + size, tokens=self.tokens[size:])


class Packer:
    """Best-fit packing into at most `open_windows` windows at a time; `add` and `close` give the finished ones."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.open_windows = window, open_windows
        self.open: list[tuple[int, list[Piece]]] = []  # room left, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.tokens) >= self.window:
            whole, piece = piece.cut(self.window)
            yield [whole]
        while size := len(piece.tokens):
            fitting = [i for i, (room, _) in enumerate(self.open) if room >= size]
            if fitting:
                i = min(fitting, key=lambda i: self.open[i][0])
            elif len(self.open) < self.open_windows:
                i = len(self.open)
                self.open.append((self.window, []))
            else:
                i = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, pieces = self.open[i]
            placed, piece = piece.cut(min(room, size))
            self.open[i] = (room - len(placed.tokens), [*pieces, placed])
            if self.open[i][0] == 0:
                yield self.open.pop(i)[1]

    def close(self) -> Iterator[list[Piece]]:
        """Fill the open windows from one another; at most the last one stays short."""
        rest = Packer(self.window, 1)
        for _, pieces in sorted(self.open, key=lambda w: w[0]):
            for piece in pieces:
                yield from rest.add(piece)
        yield from (pieces for _, pieces in rest.open)


def _rows(windows: Iterable[tuple[int | None, list[Piece]]], batch: int = 256) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()), ("text_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])
    rows: list[dict] = []
    for number, pieces in windows:
        offset = 0
        for p in pieces:
            rows.append({"id": p.id, "start": p.start, "tokens": p.tokens.astype("<u4").tobytes(),
                         "text_tokens": p.text_tokens, "sequence_id": number, "offset": offset})
            offset += len(p.tokens)
        if len(rows) >= batch:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text",
               window: int = WINDOW, open_windows: int = 32) -> DataFrame:
    """Tokens of all texts, each followed by END_ID, in sequences of at most `window`.

    One row for each piece: the id; start, the place of its first token in the
    text's tokens; tokens, as little-endian 32-bit numbers; text_tokens, the
    length of the whole text with END_ID; sequence_id; and offset, its place
    in the sequence. Sequences are full, but for a few whose length is a power
    of two. Null texts count as empty and give END_ID alone; repeated rows are
    packed as often as they come; an empty table gives no rows. `tokenizer`
    is a file of BPE ranks that all executors can open, with its JSON file
    beside it, by default one in the folder TOKENIZER_DIR. An added token that
    stands literally in a text gets its own number.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, open_windows)
        first = TaskContext.get().partitionId() << 32

        def windows() -> Iterator[tuple[int | None, list[Piece]]]:
            number = first
            for batch in batches:
                for key, text in zip(batch.column(0), batch.column(1), strict=True):
                    tokens = np.array([*encode_text(text.as_py() or "", path), END_ID], np.uint32)
                    for done in packer.add(Piece(key.as_py(), 0, tokens, len(tokens))):
                        yield number, done
                        number += 1
            for done in packer.close():
                yield (number if sum(len(p.tokens) for p in done) == window else None), done
                number += 1

        yield from _rows(windows())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(window, 1), -1 - (TaskContext.get().partitionId() << 32)

        def windows() -> Iterator[tuple[int, list[Piece]]]:
            nonlocal number
            for batch in batches:
                for row in batch.to_pylist():
                    piece = Piece(row["id"], row["start"], np.frombuffer(row["tokens"], "<u4"), row["text_tokens"])
                    for done in packer.add(piece):
                        yield number, done
                        number -= 1
            for done in packer.close():
                for short in _powers_of_two(done):
                    yield number, short
                    number -= 1

        yield from _rows(windows())

    packed = written(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column)).mapInArrow(pack, PIECES), "packing")
    left = packed.where("sequence_id IS NULL")
    parts = -(-docs.rdd.getNumPartitions() // MERGED_TOGETHER)  # a partition leaves less than one window
    merged = written(left.repartition(parts).mapInArrow(merge, PIECES), "packing")
    return packed.where("sequence_id IS NOT NULL").unionByName(merged).withColumnRenamed("id", id_column)


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a short window into sequences whose lengths are powers of two, longest first."""
    left = list(pieces)
    total = sum(len(p.tokens) for p in left)
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            room, sequence = 1 << bit, []
            while room:
                taken, rest = left.pop(0).cut(room)
                sequence.append(taken)
                room -= len(taken.tokens)
                if len(rest.tokens):
                    left.insert(0, rest)
            yield sequence
