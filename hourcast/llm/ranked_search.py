"""Ranked full-text search: the texts that fit each of a set of search texts best.

Texts of equal length norm form a stratum. Within a stratum the postings of a
term lie by falling frequency, and what a frequency adds to a score is worked
out once for all texts that share it. The first posting of each term therefore
bounds every score of the stratum: a search visits strata by falling bound and
stops where no better text can follow.

The index is spread over tasks by stratum, and a large stratum over several.
Each task searches its part for its own best texts, and these few are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import written

#: A-Z as a-z; other ASCII characters than letters and digits part terms.
SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Searches are read by the driver and run in passes of so many texts or bytes.
SEARCHES_AT_ONCE = 5000
SEARCH_BYTES_AT_ONCE = 16_000_000
#: A task inverts and searches so many postings at a time.
POSTINGS_AT_ONCE = 4_000_000
NO_ID = -1 << 63


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, in order: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(SIGNS).split()


def rank_texts(docs: DataFrame, searches: DataFrame, best: int = 10, id_column: str = "doc_id", text_column: str = "text",
               search_id: str = "item_id", search_text: str = "text") -> DataFrame:
    """(search id, rank, id, score): the `best` texts of `docs` for each row of `searches`, best first.

    A term counts `w * (10^9 tf / (1000 tf + 8 m))` in whole numbers, where tf
    is its frequency in the text, `w = 1000 ln((2N + 2) / (2 df + 1))`, and
    `m = 10 + 90 n N / L` compares the text's length n with the mean. N is the
    number of texts that have terms, L their length together. Each term of a
    search counts once. Texts without any of them are no results, so a search
    may have fewer than `best`; one without terms, or null, has none. Equal
    scores stand by rising id, texts without an id first. Repeated rows are
    texts, or searches, of their own. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    none = docs.sparkSession.createDataFrame([], "search long, search_id long, id long, score long")
    found = reduce(DataFrame.unionByName, (_search(texts, some, first, best) for first, some in _passes(
        searches.select(F.col(search_id).cast("long").alias("id"), F.col(search_text).alias("text")))), none)
    by_score = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
            .select(F.col("search_id").alias(search_id), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_column), "score"))


def _passes(searches: DataFrame) -> Iterator[tuple[int, list[tuple[int | None, set[bytes]]]]]:
    """The searches with their terms, a bounded number at a time, each list with the number of its first."""
    some: list[tuple[int | None, set[bytes]]] = []
    first = size = 0
    for row in searches.toLocalIterator():
        some.append((row.id, set(terms(row.text))))
        size += len(row.text or "")
        if len(some) == SEARCHES_AT_ONCE or size >= SEARCH_BYTES_AT_ONCE:
            yield first, some
            first, some, size = first + len(some), [], 0
    if some:
        yield first, some


def _search(texts: DataFrame, searches: list[tuple[int | None, set[bytes]]], first: int, best: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(wanted for _, wanted in searches))))}
    counted = written(texts.mapInArrow(lambda batches: _counts(batches, vocabulary),
                                       "id long, n long, terms array<int>, tfs array<int>"), "search")
    total = counted.where("n > 0").agg(F.count("*").alias("texts"), F.sum("n").alias("length")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, count in held:
        weights[term] = math.floor(1000 * math.log((2 * total.texts + 2) / (2 * count + 1)))
    wanted = [(first + i, key, np.array([vocabulary[t] for t in sorted(own)], np.int64)) for i, (key, own) in enumerate(searches)]
    index = (counted.where("size(terms) > 0")
             .withColumn("m", F.expr(f"10 + (90 * CAST(n AS DECIMAL(38, 0)) * {total.texts}) DIV {total.length or 1}"))
             .repartitionByRange("m", F.xxhash64("id")).sortWithinPartitions("m").select("id", "m", "terms", "tfs"))
    return index.mapInArrow(lambda batches: _best(batches, weights, wanted, best), "search long, search_id long, id long, score long")


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The length of each text, and which terms of the vocabulary it holds how often."""
    for batch in batches:
        sizes, numbers, tfs, ends = [], [], [], [0]
        for text in batch.column(1):
            found = terms(text.as_py())
            counts = Counter(filter(vocabulary.__contains__, found))
            sizes.append(len(found))
            numbers += map(vocabulary.__getitem__, counts)
            tfs += counts.values()
            ends.append(len(tfs))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (numbers, tfs)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "tfs"])


def _best(batches: Iterator[pa.RecordBatch], weights: np.ndarray, searches: list[tuple[int, int | None, np.ndarray]],
          best: int) -> Iterator[pa.RecordBatch]:
    """The best texts of a task's strata for each search."""
    tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches)
    for part in _parts(batches):
        strata = Strata(*part, weights)
        tops = [strata.search(wanted, best, *top) for (_, _, wanted), top in zip(searches, tops, strict=True)]
    rows = [Row(number, key, int(i), int(score)) for (number, key, _), (ids, scores) in zip(searches, tops, strict=True)
            for i, score in zip(ids, scores, strict=True)]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["search", "search_id", "id", "score"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, norms, number of terms of each text, terms, frequencies), of some batches at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        terms_, tfs = batch.column(2), batch.column(3)
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), terms_.value_lengths().to_numpy(),
                     terms_.flatten().to_numpy(), tfs.flatten().to_numpy()))
        if sum(len(h[3]) for h in held) >= POSTINGS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


class Strata:
    """The inverted texts of some strata; the texts come in order of their norms."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, weights: np.ndarray):
        self.ids = ids
        _, first, stratum = np.unique(norms, return_index=True, return_inverse=True)
        self.texts = np.append(first, len(ids))
        place = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-tfs, stratum[place], terms))
        self.places, terms, tfs = place[order], terms[order].astype(np.int64), tfs[order].astype(np.int64)
        strata = stratum[self.places]
        new_list = (np.diff(terms, prepend=-1) != 0) | (np.diff(strata, prepend=-1) != 0)
        lists, equal = np.flatnonzero(new_list), np.flatnonzero(new_list | (np.diff(tfs, prepend=0) != 0))
        impacts = weights[terms[equal]] * (10**9 * tfs[equal] // (1000 * tfs[equal] + 8 * norms[first][strata[equal]]))
        self.impacts = np.repeat(impacts, np.diff(np.append(equal, len(terms))))
        self.edges = np.append(lists, len(terms))
        self.strata, self.bounds = strata[lists], self.impacts[lists]
        self.lists = np.searchsorted(terms[lists], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, best: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The `best` ids and scores, given those found before; strata that can't beat the last of them are left out."""
        lists = np.concatenate([np.arange(self.lists[t], self.lists[t + 1]) for t in terms] or [np.zeros(0, np.int64)])
        lists = lists[np.argsort(self.strata[lists], kind="stable")]
        bounds = np.zeros(len(self.texts) - 1, np.int64)
        np.add.at(bounds, self.strata[lists], self.bounds[lists])
        own = np.searchsorted(self.strata[lists], np.arange(len(bounds) + 1))
        for stratum in np.argsort(-bounds, kind="stable"):
            if bounds[stratum] == 0 or len(scores) == best and bounds[stratum] < scores[-1]:
                break
            start, end = self.texts[stratum:stratum + 2]
            sums = np.zeros(end - start, np.int64)
            for i in lists[own[stratum]:own[stratum + 1]]:
                postings = slice(self.edges[i], self.edges[i + 1])
                sums[self.places[postings] - start] += self.impacts[postings]
            found = np.flatnonzero(sums)
            ids, scores = np.append(ids, self.ids[start + found]), np.append(scores, sums[found])
            order = np.lexsort((ids, -scores))[:best]
            ids, scores = ids[order], scores[order]
        return ids, scores
