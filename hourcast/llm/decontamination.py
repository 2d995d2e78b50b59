"""Benchmark items that leaked into training texts, found by searching the benchmark with every passage.

The benchmark is indexed by word pairs with BM25 weights (a question of one
word by that word). Every passage of
every text is a query, and block-max WAND retrieves all items above the
threshold: posting lists carry the largest weight of the whole list and of
each block, so stretches of items that can't reach it are skipped. Weights are
scaled so that an item which would pass the final check scores 1 or more. That
check compares words: enough of the question's five-word shingles and of the
answer's words must stand in the passage, the latter in any order, so only the
question's pairs count towards the threshold.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
ANSWER_SHARE = 0.25
MAX_INDEXED_ITEMS = 50_000
BLOCK = 32
K1, B = 1.2, 0.75
MATCHES = "array<struct<item_id:bigint,first_word:bigint,score:double,question_overlap:double,answer_overlap:double>>"
WORD = re.compile(r"\w+")


class Item(NamedTuple):
    id: int | None
    words: int
    question: frozenset[tuple[str, ...]]
    answer: frozenset[str]


class Postings(NamedTuple):
    items: list[int]
    weights: list[float]
    block_max: list[float]
    max: float


def shingles(words: list[str]) -> frozenset[tuple[str, ...]]:
    """Five-word shingles; of fewer words, the whole sequence."""
    return frozenset(tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1)))


class BenchmarkIndex:
    """A BM25 index of benchmark items; the last quarter of an item's words is its answer."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.items: list[Item] = []
        pairs: list[Counter] = []
        sure: list[set] = []  # what the question alone is indexed by
        for key, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) < 2:
                continue
            cut = len(words) - max(1, int(ANSWER_SHARE * len(words)))
            self.items.append(Item(key, len(words), shingles(words[:cut]), frozenset(words[cut:])))
            asked = set(zip(words[:cut], words[1:cut], strict=False)) or {(words[0],)}
            sure.append(asked)
            pairs.append(Counter([*zip(words, words[1:], strict=False), *(term for term in asked if len(term) == 1)]))
        self.longest = max((item.words for item in self.items), default=1)
        found_in = Counter(pair for counts in pairs for pair in counts)
        mean = sum(sum(c.values()) for c in pairs) / max(1, len(pairs))
        postings: dict[tuple[str, ...], list[tuple[int, float]]] = defaultdict(list)
        for i, (item, counts, asked) in enumerate(zip(self.items, pairs, sure, strict=True)):
            norm = K1 * (1 - B + B * sum(counts.values()) / mean)
            weights = {pair: log(1 + (len(pairs) - found_in[pair] + 0.5) / (found_in[pair] + 0.5)) * n * (K1 + 1) / (n + norm)
                       for pair, n in counts.items()}
            # A passage that passes the check lacks at most one of the question's pairs for each missing shingle.
            spare = int((1 - LEAST_OVERLAP) * len(item.question) + 1e-9)
            least = sum(sorted(weights[pair] for pair in asked)[:max(1, len(asked) - spare)])
            for pair, weight in weights.items():
                postings[pair].append((i, weight / least))
        self.postings = {}
        for pair, entries in postings.items():
            numbers, weights = map(list, zip(*entries, strict=True))
            blocks = [max(weights[k:k + BLOCK]) for k in range(0, len(weights), BLOCK)]
            self.postings[pair] = Postings(numbers, weights, blocks, max(blocks))
        self.single = any(len(term) == 1 for term in self.postings)

    def search(self, pairs: set[tuple[str, ...]]) -> Iterator[tuple[int, float]]:
        """All items that score 1 or more for a set of indexed pairs, by block-max WAND."""
        lists = [self.postings[pair] for pair in pairs]
        if sum(p.max for p in lists) < 1 - 1e-9:
            return
        cursors = [[p.items[0], 0, p] for p in lists]  # item, place, postings
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = 0.0
            for last, cursor in enumerate(cursors):
                bound += cursor[2].max
                if bound >= 1 - 1e-9:
                    break
            else:
                return
            pivot = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            ahead = cursors[:last + 1]
            for cursor in ahead:
                _advance(cursor, pivot)
            live = [c for c in ahead if c[0] is not None]
            if sum(c[2].block_max[c[1] // BLOCK] for c in live) >= 1 - 1e-9:
                score = sum(c[2].weights[c[1]] for c in live if c[0] == pivot)
                if score >= 1 - 1e-9:
                    yield pivot, score
                beyond = pivot + 1
            else:  # no item up to the first end of a block, or the next list's item, can reach the threshold
                ends = [c[2].items[min(len(c[2].items), (c[1] // BLOCK + 1) * BLOCK) - 1] + 1 for c in live]
                beyond = max(pivot + 1, min([*ends, *(c[0] for c in cursors[last + 1:last + 2])]))
            for cursor in live:
                _advance(cursor, beyond)
            cursors = [c for c in cursors if c[0] is not None]

    def matches(self, text: str | None) -> list[dict]:
        """Items found in a text, each once, at the passage where its question overlaps most.

        Passages are twice as long as the longest item and start every such
        length, so each item lies within one.
        """
        words = WORD.findall((text or "").lower())
        by_stretch: dict[int, set] = defaultdict(set)
        known = self.postings
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in known:
                by_stretch[i // self.longest].add(pair)
        if self.single:
            for i, word in enumerate(words):
                if (word,) in known:
                    by_stretch[i // self.longest].add((word,))
        best: dict[int, dict] = {}
        for stretch in sorted(by_stretch.keys() | {s - 1 for s in by_stretch if s}):
            pairs = by_stretch.get(stretch, set()) | by_stretch.get(stretch + 1, set())
            start = stretch * self.longest
            passage = words[start:start + 2 * self.longest + 1]
            there: dict[int, frozenset] = {}
            for number, score in self.search(pairs):
                item = self.items[number]
                size = len(next(iter(item.question)))
                if size not in there:
                    there[size] = frozenset(zip(*(passage[k:] for k in range(size)), strict=False))
                question = len(item.question & there[size]) / len(item.question)
                answer = len(item.answer.intersection(passage)) / len(item.answer)
                if min(question, answer) >= LEAST_OVERLAP and question > best.get(number, {}).get("question_overlap", 0):
                    best[number] = {"item_id": item.id, "first_word": start, "score": score,
                                    "question_overlap": question, "answer_overlap": answer}
        return [best[number] for number in sorted(best)]


def _advance(cursor: list, item: int) -> None:
    """Move a cursor to its first posting at or after an item; its item is None at the end."""
    place, numbers = cursor[1], cursor[2].items
    while place < len(numbers) and numbers[place] < item:
        after = (place // BLOCK + 1) * BLOCK
        place = after if after <= len(numbers) and numbers[after - 1] < item else place + 1
    cursor[0], cursor[1] = (numbers[place], place) if place < len(numbers) else (None, place)


def _indexes(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[tuple[Broadcast[BenchmarkIndex], bool]]:
    """Indexes of about MAX_INDEXED_ITEMS items each, built one at a time, and whether there are several."""
    shards = -(-max(1, benchmark.count()) // MAX_INDEXED_ITEMS)
    items = benchmark.select(F.col(id_column).cast("long"), F.col(text_column))
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(shards)) == shard).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows])), shards > 1


def _searched(text: Column, index: Broadcast[BenchmarkIndex]) -> Column:
    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([index.value.matches(t) for t in texts], dtype=object)

    return search(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each benchmark item found in each row of `docs`: the id, and the item with its place, score and overlaps.

    Items with fewer than two words, and null ones, are never found; null
    texts hold none. A benchmark beyond MAX_INDEXED_ITEMS is searched in
    several passes over `docs`, so no task holds more than one index.
    """
    found = []
    for index, several in _indexes(benchmark):
        here = docs.select(F.col(id_column), _searched(F.col(text_column), index).alias("found")).select(id_column, F.inline("found"))
        found.append(written(here, "leaks") if several else here)
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, as they are; one pass for each index."""
    for index, several in _indexes(benchmark):
        docs = docs.where(F.size(_searched(F.col(text_column), index)) == 0)
        docs = written(docs, "leaks") if several else docs
    return docs
