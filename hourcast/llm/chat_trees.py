"""Conversations as prefix trees of tokens for training, with shared turns only once.

Conversations that begin alike share these turns. Sorted by what their turns
say, conversations with a common beginning stand together, in the order of a
walk through their prefix tree, depth first. So each adds only the turns that
the one before doesn't have. A turn sees itself and its ancestors, and its
position ids go on from its parent, whatever branches lie between them.

Only checksums and sizes of turns are sorted. The tokens join them at the end.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written
from hourcast.llm.tokens import encode_text, load_tokenizer

START, END, LEARNED_ROLE = "<s>", "</s>", "assistant"
#: Marks of turns, here and in other common templates. Inside texts they get a backslash, or one more, after their first sign.
MARKS = r"(/?s>|/?INST\]|</?SYS>>)"
WINDOW = 8192
#: So many conversations at most end in one sequence, as copies take no room in it.
CONVERSATIONS = 4096

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = pa.schema([("row", pa.int64()), ("conversation", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("opening", pa.string()),
                   ("digest", pa.binary()), ("size", pa.int64()), ("tokens", pa.list_(pa.int32())), ("loss", pa.list_(pa.int32()))])
PLACES = pa.schema([("row", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("position", pa.int64()), ("depth", pa.int64()),
                    ("sees", SPANS), ("children", pa.int64()), ("ending", pa.list_(pa.int64()))])
CONTENTS = pa.schema([("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    return re.sub(rf"([<\[])(\\*){MARKS}", r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*){MARKS}", r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a sequence: what comes before its text, the text, and what comes after."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{name}\n", escape(text), END


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    name, text = formatted.removeprefix(START).removesuffix(END).split("\n", 1)
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)), unescape(text)


def merge_conversations(conversations: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                        id_column: str = "conv_id") -> DataFrame:
    """Sequences of token trees, one row for each turn in them.

    sequence_id and offset say where the turn's tokens stand; they follow one
    another without gaps. position is the position id of the first token, and
    `sees` lists the stretches of the sequence that the turn's tokens attend
    to besides their own turn. `loss` holds the first and last token to learn
    from, end exclusive: the text of an assistant's turn, else nothing.
    depth, children and `ending`, the conversations whose last turn it is,
    describe the tree.

    `conversations` has turn, role and text beside its id. Turns stand by
    number, those without one first, and equal numbers by role and how their
    text begins; all count, repeated ones too. Null roles and texts are empty.
    A sequence holds at most `window` tokens, or one longer conversation.
    Where a tree goes on in another sequence, it repeats the turns above. An
    empty table gives no rows. `tokenizer` is a file of BPE ranks with its
    JSON file beside it, by default one in the folder TOKENIZER_DIR; a
    conversation's list of turns, not their texts, must fit in a task's memory.
    """
    path = tokenizer or _default_tokenizer()
    turns = written(conversations.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("conversation"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(lambda batches: _tokenized(batches, path), _ddl(TURNS)), "chats")
    listed = turns.groupBy("conversation").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "opening", "digest", "size", "row"))).alias("turns"))
    places = (listed.select("conversation", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"), F.col("turns.row").alias("rows"))
              .repartitionByRange("digests", "conversation").sortWithinPartitions("digests", "conversation")
              .mapInArrow(lambda batches: _placed(batches, window), _ddl(PLACES)))
    return turns.join(places, "row").select(*PLACES.names[1:], "tokens", "loss")


def conversation_contents(trees: DataFrame, tokenizer: str | None = None, id_column: str = "conv_id") -> DataFrame:
    """What the sequences of `merge_conversations` say, read back from their tokens, for each conversation.

    turns_sha256 covers role, line break, text and line break of each turn;
    loss_sha256 all text to learn from, loss_chars characters long.
    """
    path = tokenizer or _default_tokenizer()
    return (trees.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").select("depth", "children", "ending", "tokens", "loss")
            .mapInArrow(lambda batches: _read(batches, path), _ddl(CONTENTS)).withColumnRenamed("conversation", id_column))


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", SPANS: "array<struct<start:long,end:long>>",
             pa.list_(pa.int32()): "array<int>", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{column.name} {names[column.type]}" for column in schema)


def _tokenized(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    mark = lru_cache(1024)(lambda text: encode_text(text, path, added=False))
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            role, text = row["role"], row.pop("text")
            before, said, after = format_turn(role, text)
            tokens = [*mark(before), *encode_text(said, path, added=False), *mark(after)]
            learned = [len(mark(before)), len(tokens) - len(mark(after))] if role == LEARNED_ROLE else [0, 0]
            digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            rows.append({**row, "opening": text[:32], "digest": digest, "size": len(tokens), "tokens": tokens, "loss": learned})
        yield pa.RecordBatch.from_pylist(rows, TURNS)


@dataclass
class _Node:
    row: int
    digest: bytes
    size: int
    sequence_id: int
    offset: int
    position: int
    depth: int
    sees: list[tuple[int, int]]
    children: int = 0
    ending: list[int | None] = field(default_factory=list)

    def below(self) -> list[tuple[int, int]]:
        """What this node's children see."""
        if self.sees and self.sees[-1][1] == self.offset:
            return [*self.sees[:-1], (self.sees[-1][0], self.offset + self.size)]
        return [*self.sees, (self.offset, self.offset + self.size)]


def _placed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Places for the turns of sorted conversations; a node is passed on once all below it has its place."""
    sequence, used, ended = TaskContext.get().partitionId() << 32, 0, 0
    path: list[_Node] = []
    done: list[_Node] = []
    for batch in batches:
        for conversation, digests, sizes, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            shared = 0
            while shared < min(len(path), len(digests)) and path[shared].digest == digests[shared]:
                shared += 1
            new = sum(sizes[shared:])
            if path and (new and used + new > window or ended == CONVERSATIONS):
                sequence, used, ended, shared = sequence + 1, 0, 0, 0
            done += reversed(path[shared:])
            del path[shared:]
            for row, digest, size in zip(rows[shared:], digests[shared:], sizes[shared:], strict=True):
                parent = path[-1] if path else None
                position = parent.position + parent.size if parent else 0
                path.append(_Node(row, digest, size, sequence, used, position, len(path), parent.below() if parent else []))
                used += size
                if parent:
                    parent.children += 1
            path[-1].ending.append(conversation)
            ended += 1
        yield _node_rows(done)
        done = []
    yield _node_rows(path)


def _node_rows(nodes: list[_Node]) -> pa.RecordBatch:
    rows = [{name: getattr(node, name) for name in PLACES.names} for node in nodes]
    for row in rows:
        row["sees"] = [{"start": start, "end": end} for start, end in row["sees"]]
    return pa.RecordBatch.from_pylist(rows, PLACES)


@dataclass
class _Said:
    """All turns down to a node."""

    turns: Any
    learned: Any
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0

    def copy(self) -> _Said:
        return _Said(self.turns.copy(), self.learned.copy(), self.n_turns, self.loss_chars, self.formatted_chars)


def _read(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Walk the trees depth first; branches copy what was said above them, so shared turns are read once."""
    decode = load_tokenizer(path).decode
    above: list[tuple[_Said, int]] = []  # what was said, and how many children are still to come
    for batch in batches:
        rows = []
        for node in batch.to_pylist():
            del above[node["depth"]:]
            if above:
                said, left = above[-1]
                above[-1] = (said, left - 1)
                said = said.copy() if left > 1 else said
            else:
                said = _Said(hashlib.sha256(), hashlib.sha256())
            tokens, (start, end) = node["tokens"], node["loss"]
            formatted, learned = decode(tokens), unescape(decode(tokens[start:end]))
            role, text = read_turn(formatted)
            said.turns.update(f"{role}\n{text}\n".encode())
            said.learned.update(learned.encode())
            said.n_turns += 1
            said.loss_chars += len(learned)
            said.formatted_chars += len(formatted)
            above.append((said, node["children"]))
            rows += [(key, said.n_turns, said.turns.hexdigest(), said.loss_chars, said.learned.hexdigest(), said.formatted_chars)
                     for key in node["ending"]]
        yield pa.RecordBatch.from_pylist([dict(zip(CONTENTS.names, row, strict=True)) for row in rows], CONTENTS)
