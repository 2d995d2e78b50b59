"""Toxic texts, found by averaged character n-gram embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams, so a
misspelt or newly derived word is close to those seen in training. A passage is
the average of its words, and a linear softmax over it gives the chance that it
is toxic. Labels belong to whole texts, and a long text may be toxic in one
place only, so a text is judged by its most toxic passage, in training as in
use. Embeddings and softmax are trained together by gradient descent in numpy,
on a sample of labelled texts of bounded size.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import in_small_parts

WORD = re.compile(r"\w+")
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
PASSAGE_WORDS = 16
#: Factor on passage averages, so that one word in a passage can tip the softmax.
SHARPNESS = 20.0
#: Keeps rare n-grams from taking full steps.
EPSILON = 1e-4


def word_grams(words: list[str], at_once: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of words with their borders marked, word after word, and how many each has."""
    parts = [_hashed_grams(words[i:i + at_once]) for i in range(0, len(words), at_once)]
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate([grams for grams, _ in parts]), np.concatenate([counts for _, counts in parts])


def _hashed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    marked = [f"<{word}>" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, marked), np.int64, len(words)))
    hashes, owners = [], []
    for size in GRAMS:
        last = len(letters) - size + 1
        if last <= 0:
            continue
        value = np.full(last, size, np.uint64)
        for k in range(size):
            value = (value ^ letters[k:k + last]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        inside = owner[:last] == owner[size - 1:size - 1 + last]
        hashes.append((value[inside] & np.uint64(BUCKETS - 1)).astype(np.int32))
        owners.append(owner[:last][inside])
    hashed, belongs = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(belongs, kind="stable")
    return hashed[order], np.bincount(belongs, minlength=len(words))


def _means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Means of consecutive runs; every word has at least one n-gram."""
    if not len(sizes):
        return np.zeros(0)
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=0) / sizes.reshape(-1, *[1] * (values.ndim - 1))


def _best_passages(words: np.ndarray, sizes: np.ndarray, word_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of word numbers: start, length and mean score of its highest-scoring passage."""
    total = np.concatenate(([0.0], np.cumsum(word_scores[words], dtype=np.float64)))
    ends = np.cumsum(sizes)
    starts, lengths, best = ends - sizes, np.minimum(sizes, PASSAGE_WORDS), np.zeros(len(sizes))
    first = starts.copy()
    for i, (start, end, length) in enumerate(zip(starts.tolist(), ends.tolist(), lengths.tolist(), strict=True)):
        if length:
            sums = total[start + length:end + 1] - total[start:end - length + 1]
            at = int(sums.argmax())
            first[i], best[i] = start + at, sums[at] / length
    return first, lengths, best


def _numbered(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, all words by their number, and how many each text has."""
    numbers: dict[str, int] = {}
    words, sizes = array("i"), []
    for text in texts:
        own = [numbers.setdefault(word, len(numbers)) for word in WORD.findall((text or "").lower())]
        words.extend(own)
        sizes.append(len(own))
    return list(numbers), np.frombuffer(words, np.int32) if words else np.zeros(0, np.int32), np.array(sizes, np.int64)


#: A long text teaches by so many random passages of so many characters.
SAMPLED_PASSAGES, SAMPLED_CHARS = 20, 1000


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds of toxic, the bias, and the share of toxic training texts."""

    weights: np.ndarray
    bias: float
    base_rate: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic; texts without words get the base rate."""
        distinct, words, sizes = _numbered(texts)
        grams, counts = word_grams(distinct)
        *_, best = _best_passages(words, sizes, _means(self.weights[grams], counts))
        return np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30))), self.base_rate)


def fit(texts: list[str | None], toxic: list[int], base_rate: float, dimensions: int = 8, epochs: int = 30,
        batch: int = 500, rate: float = 0.05, decay: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Train on texts with labels 0 and 1 by Adam over mini-batches, with weight decay.

    Half of the epochs look at random passages, as nothing is known yet about
    where a text is toxic, the rest at the most toxic ones. Without both
    labels there is nothing to tell apart, and every text gets the base rate.
    """
    labels = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        odds = np.clip(base_rate, 1e-6, 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(odds / (1 - odds))), base_rate)
    distinct, words, sizes = _numbered(texts)
    grams, counts = word_grams(distinct)
    gram_starts, starts, lengths = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes, np.minimum(sizes, PASSAGE_WORDS)
    random = np.random.default_rng(seed)
    parameters = [random.normal(0, 0.01, (BUCKETS, dimensions)).astype(np.float32),
                  random.normal(0, 1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    usable = np.flatnonzero(sizes)
    balance = len(labels) / (2 * np.bincount(labels, minlength=2))
    for epoch in range(epochs):
        embeddings, softmax, bias = parameters
        if 2 * epoch < epochs:
            first = starts + (random.random(len(sizes)) * (sizes - lengths + 1)).astype(np.int64)
        else:
            first, *_ = _best_passages(words, sizes, _means((embeddings @ (softmax[:, 1] - softmax[:, 0]))[grams], counts))
        for chosen in np.array_split(random.permutation(usable), -(-len(usable) // batch)):
            embeddings, softmax, bias = parameters
            n = lengths[chosen]
            own = words[np.repeat(first[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            k = counts[own]
            own_grams = grams[np.repeat(gram_starts[own] - (np.cumsum(k) - k), k) + np.arange(k.sum())]
            passages = SHARPNESS * _means(_means(embeddings[own_grams], k), n)
            logits = passages @ softmax + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chances / chances.sum(axis=1, keepdims=True) - np.eye(2)[labels[chosen]]) / len(chosen)
            error *= balance[labels[chosen], None]
            per_gram = np.repeat(np.repeat(SHARPNESS * (error @ softmax.T) / n[:, None], n, axis=0) / k[:, None], k, axis=0)
            gradients = [np.stack([np.bincount(own_grams, per_gram[:, d], BUCKETS) for d in range(dimensions)], axis=1),
                         passages.T @ error, error.sum(axis=0)]
            step += 1
            for i, gradient in enumerate(gradients):
                means[i] += 0.1 * (gradient - means[i]).astype(np.float32)
                squares[i] += 0.01 * (gradient ** 2 - squares[i]).astype(np.float32)
                move = means[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + EPSILON)
                parameters[i] = ((1 - rate * decay * (i == 0)) * parameters[i] - rate * move).astype(np.float32)
    embeddings, softmax, bias = parameters
    return ToxicityModel((SHARPNESS * embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), base_rate)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", sample_rows: int = 2000) -> ToxicityModel:
    """Train on up to `sample_rows` labelled texts of either label, chosen by a hash of their ids.

    Of texts longer than SAMPLED_PASSAGES times SAMPLED_CHARS, that many
    random passages are used, so what is learned from has a fixed size at
    most. Rows without id or label teach nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    sample = known.sparkSession.createDataFrame(
        [tuple(row) for label in (0, 1)
         for row in known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()],
        known.schema)
    text, starts = F.col("text"), F.length("text") - SAMPLED_CHARS
    passages = F.transform(F.sequence(F.lit(1), F.lit(SAMPLED_PASSAGES)),
                           lambda k: text.substr((F.pmod(F.xxhash64("id", k), starts) + 1).cast("int"), F.lit(SAMPLED_CHARS)))
    used = F.when(F.length("text") > SAMPLED_PASSAGES * SAMPLED_CHARS, F.array_join(passages, " ")).otherwise(text)
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(sample), "id").select(used.alias("text"), "label").collect())
    base_rate = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([row["text"] for row in rows], [row["label"] for row in rows], base_rate)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance that each text of a column is toxic, between 0 and 1; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield in_small_parts(texts, model.scores)

    return score(text)
