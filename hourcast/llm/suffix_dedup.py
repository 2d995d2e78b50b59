"""Removal of passages that occur more than once, byte by byte, by a distributed merge of sampled suffixes.

1. Texts are put together in blocks. Every window of a text picks an anchor by
   content alone, so equal windows pick the same one. Each block sorts the keys
   of its anchors' suffixes, merges equal ones, and sends each part of the key
   range a front-coded run. A loser tree merges the runs of a part, and what
   neighbours share tells which keys occur again.
2. If all that an anchor's windows cover occurs again, all of them are repeats.
   If only its core does, one of the windows may: the end of a repeated passage
   lies there. These single windows are merged in the same way.

A run has a key once, however many texts of its block hold it, so a passage in
a third of all texts adds one key a block. Only keys and flags are exchanged;
the blocks are read again for each step. Matches are judged on the texts as
they are, and all copies go. Keys have 96 bits or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.suffix_runs import FIRST, KEY_BYTES, MIXED, REPEATED, front_code, judge_runs, sampled_suffixes
from hourcast.llm.tables import written

LENGTH = 400
WINDOW_KEY_BYTES = 12
BLOCK_BYTES = 16_000_000
#: Bytes of text for each part of the key range.
PART_BYTES = 16_000_000
BLOCKS = "block long, ids array<long>, sizes array<long>, data binary"
RUNS = "block long, kind int, part long, shared binary, tails binary, many binary"
FLAGS = "block long, kind int, part long, flags binary"
CORES, COVERS, WINDOWS = range(3)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, kept, removed) for every row: the size of its UTF-8 text, the bytes that stay, and the cut stretches.

    Every byte goes that lies in a string of `length` bytes which also starts
    anywhere else, in the same row or another one. Stretches are start and
    end, end exclusive. Null texts count as empty; repeated rows are repeats of
    each other. What stays may begin or end inside a character.
    """
    blocks = written(docs.select(F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit(""))).mapInArrow(_blocks, BLOCKS), "suffixes")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    anchors = _judged(blocks.mapInArrow(lambda batches: _anchor_runs(batches, length, parts), RUNS), KEY_BYTES)
    ends = blocks.join(anchors, "block").mapInArrow(lambda batches: _window_runs(batches, length, parts), RUNS)
    flags = anchors.unionByName(_judged(ends, WINDOW_KEY_BYTES)).groupBy("block").agg(F.flatten(F.collect_list("flags")).alias("flags"))
    schema = "id long, n_bytes long, kept binary, removed array<struct<start:bigint,end:bigint>>"
    return (blocks.join(flags, "block", "left").select("ids", "sizes", "data", "flags")
            .mapInArrow(lambda batches: _cut(batches, length), schema).withColumnRenamed("id", id_column))


def _judged(runs: DataFrame, width: int) -> DataFrame:
    """(block, flags): what the merge of all blocks' runs says of the keys of each."""
    def judge(table: pa.Table) -> pa.Table:
        rows = [(r["shared"], r["tails"], np.frombuffer(r["many"], np.uint8)) for r in table.select(["shared", "tails", "many"]).to_pylist()]
        flags = pa.array([found.tobytes() for found in judge_runs(rows, width)], pa.binary())
        return table.select(["block", "kind", "part"]).append_column("flags", flags)

    judged = runs.groupBy("kind", "part").applyInArrow(judge, FLAGS)
    return written(judged.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "flags")).alias("flags")), "suffixes")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts put together and compressed, some megabytes at a time."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
    number, pack = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=3).compress
    ids: list[int | None] = []
    texts: list[bytes] = []
    room = BLOCK_BYTES

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": number, "ids": ids, "sizes": list(map(len, texts)), "data": pack(b"".join(texts))}], schema)

    for batch in batches:
        for key, text in zip(*batch.columns, strict=True):
            ids.append(key.as_py())
            texts.append(text.as_py().encode("utf-8"))
            room -= len(texts[-1]) + 100
            if room <= 0:
                yield block()
                number, ids, texts, room = number + 1, [], [], BLOCK_BYTES
    if ids:
        yield block()


class _Block:
    """The texts of a block with their anchors and keys, the same each time they are read."""

    def __init__(self, sizes: list[int], data: bytes, length: int):
        whole = zstandard.ZstdDecompressor().decompress(data)
        ends = np.cumsum([0, *sizes]).tolist()
        self.length = length
        self.texts = [whole[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        found = [sampled_suffixes(text, length) for text in self.texts]
        self.text = np.repeat(np.arange(len(found)), [len(first) for first, *_ in found])
        self.first, self.last, keys = (np.concatenate(column) for column in zip(*found, strict=True))
        halves = keys.view(f"S{KEY_BYTES // 2}").reshape(-1, 2)
        self.cores, self.core, _ = self._extremes(keys)
        turned = np.ascontiguousarray(halves[:, ::-1]).view(f"S{KEY_BYTES}").ravel()
        self.covers, self.one, self.cover, self.copies = np.unique(turned, return_index=True, return_inverse=True, return_counts=True)

    @staticmethod
    def _extremes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The least and the greatest key of each core, and for each anchor a key of its core.

        Two keys are enough to see that a core comes with different covers.
        """
        distinct, which = np.unique(keys, return_inverse=True)
        core = distinct.view(f"S{KEY_BYTES // 2}").reshape(-1, 2)[:, 0]
        new = np.append(True, core[1:] != core[:-1])[:len(core)]
        kept = new | np.append(new[1:], True)[:len(core)]
        first = np.maximum.accumulate(np.where(new, np.cumsum(kept) - 1, 0))
        return distinct[kept], first[which], which

    def judge(self, flags: dict[int, np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Which anchors' windows are all repeats, and (text, start) of the single windows to look at."""
        cover = flags[COVERS][self.cover]
        shown = np.zeros(len(self.text), bool)
        shown[self.one] = True
        single = (flags[CORES][self.core] & MIXED > 0) & shown & ((cover & REPEATED == 0) | (cover & FIRST > 0))
        return cover & REPEATED > 0, [(t, i) for t, a, b in zip(self.text[single].tolist(), self.first[single].tolist(), self.last[single].tolist(), strict=True)
                                      for i in range(a, b + 1)]

    def windows(self, places: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different keys of single windows, which one each has, and how many have it."""
        digest, texts, length = xxhash.xxh3_128_digest, self.texts, self.length
        keys = b"".join([digest(texts[t][i:i + length])[:WINDOW_KEY_BYTES] for t, i in places])
        return np.unique(np.frombuffer(keys, f"S{WINDOW_KEY_BYTES}"), return_inverse=True, return_counts=True)


def _runs(block: int, kind: int, keys: np.ndarray, many: np.ndarray, parts: int) -> Iterator[dict]:
    """Sorted keys as one front-coded run for each part of the key range."""
    lead = np.ascontiguousarray(keys).view(np.uint8).reshape(len(keys), -1)[:, :6].astype(np.int64) if len(keys) else np.zeros((0, 6), np.int64)
    part = (lead @ (256 ** np.arange(5, -1, -1))) // (-(-(1 << 48) // parts))
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True) if len(keys) else ():
        shared, tails = front_code(keys[a:b])
        yield {"block": block, "kind": kind, "part": int(part[a]), "shared": shared, "tails": tails, "many": many[a:b].astype(np.uint8).tobytes()}


def _run_rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()),
                                                       ("shared", pa.binary()), ("tails", pa.binary()), ("many", pa.binary())]))


def _anchor_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, sizes, data in zip(batch.column("block"), batch.column("sizes"), batch.column("data"), strict=True):
            block = _Block(sizes.as_py(), data.as_py(), length)
            yield _run_rows([*_runs(number.as_py(), CORES, block.cores, np.zeros(len(block.cores)), parts),
                             *_runs(number.as_py(), COVERS, block.covers, block.copies > 1, parts)])


def _flags(rows: list[dict]) -> dict[int, np.ndarray]:
    """The flags of each kind of key, in key order."""
    rows = sorted(rows, key=lambda r: (r["kind"], r["part"]))
    return {kind: np.frombuffer(b"".join(r["flags"] for r in rows if r["kind"] == kind), np.uint8) for kind in (CORES, COVERS, WINDOWS)}


def _window_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, sizes, data, flags in zip(*(batch.column(c) for c in ("block", "sizes", "data", "flags")), strict=True):
            block = _Block(sizes.as_py(), data.as_py(), length)
            keys, _, copies = block.windows(block.judge(_flags(flags.as_py()))[1])
            yield _run_rows(list(_runs(number.as_py(), WINDOWS, keys, copies > 1, parts)))


def _repeats(block: _Block, flags: dict[int, np.ndarray]) -> list[list[tuple[int, int]]]:
    """First and last start of the repeated windows of each text."""
    found: list[list[tuple[int, int]]] = [[] for _ in block.texts]
    whole, places = block.judge(flags)
    for t, a, b in zip(block.text[whole].tolist(), block.first[whole].tolist(), block.last[whole].tolist(), strict=True):
        found[t].append((a, b))
    repeated = flags[WINDOWS][block.windows(places)[1]] & REPEATED > 0
    for (t, i), again in zip(places, repeated.tolist(), strict=True):
        if again:
            found[t].append((i, i))
    return found


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    for batch in batches:
        for ids, sizes, packed, flags in zip(*batch.columns, strict=True):
            block = _Block(sizes.as_py(), packed.as_py(), length)
            rows = []
            for key, data, repeats in zip(ids.as_py(), block.texts, _repeats(block, _flags(flags.as_py() or [])), strict=True):
                removed: list[dict] = []
                for first, last in sorted(repeats):
                    if removed and first <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], last + length)
                    else:
                        removed.append({"start": first, "end": last + length})
                edges = [0, *(edge for cut in removed for edge in (cut["start"], cut["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"id": key, "n_bytes": len(data), "kept": kept, "removed": removed})
            yield pa.RecordBatch.from_pylist(rows, schema)
