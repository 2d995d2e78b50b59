"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph of words.

Texts are cut into pieces at punctuation. Each place of a piece gives one edge,
the longest phrase that begins there: it leads from its first words to its last
ones, and edges with the same words add up. Shorter phrases need no counting of
their own. A phrase occurs as often as edges leave it, plus how often a piece
ends before an edge gets its full length.

A node whose whole flow passes through one edge, in or out, is merged with it:
such a phrase never stands without the longer one. What is left is scored.

Words below the least count can't be part of a phrase, nor can pairs of
neighbours or three words in a row, so edges end before them too. Bitmaps of
fixed size tell which ones are frequent; a rare one that they let through costs
time, not correctness.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import written

LONGEST = 5
LEAST_COUNT = 100
#: A-Z as a-z, punctuation and line breaks as the end of a piece, tabs as blanks.
PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
BITMAP = 32_768  # bits that Spark keeps in one bitmap
BITMAPS = 1024
#: A task adds up so many different phrases before it passes them on.
HELD = 300_000
#: A task remembers for so many words of a language whether they are frequent.
KNOWN = 50_000
#: An odd factor below 2**31, so that products with checksums fit into 64 bits.
MIXED = 1_640_531_527
COUNTS = "lang string, phrase string, count long"


def collocations(docs: DataFrame, best: int = 2000, least: int = LEAST_COUNT, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `best` phrases of two to LONGEST words, best first.

    `a` is how often the phrase occurs, at least `least` times, and `n` the
    number of words of its language. The phrase is cut in two where
    `1000 a n / (l r)` is least, `l` and `r` being how often the parts occur;
    that is its score, in whole numbers. Phrases that only occur inside a
    longer one are left out. Equal scores stand by falling count, then by the
    bytes of the phrase. Null languages are `und`; null texts count as empty;
    repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = written(_summed(texts.mapInArrow(lambda batches: _counted(batches, lambda lang, words: list(filter(None, words))), COUNTS)), "phrases")
    frequent = words.where(F.col("count") >= least)
    bitmaps = [_bitmap(frequent.select((F.crc32(F.concat("lang", "phrase")) % (BITMAP * BITMAPS)).alias("bit")))]
    for _ in "pairs", "threes":
        bits = _summed(texts.mapInArrow(partial(_longer, bitmaps=tuple(bitmaps)), "bit long, count long"))
        bitmaps.append(_bitmap(bits.where(F.col("count") >= least)))
    phrases = _phrase_counts(texts, bitmaps, least)
    return _best(_scored(_standing_alone(phrases), phrases.drop("words").unionByName(frequent), words), best)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*(c for c in counts.columns if c != "count")).agg(F.sum("count").alias("count"))


def _bitmap(bits: DataFrame) -> bytes:
    """The bits whose numbers are in column `bit`, in 4 MB, however many there are."""
    rows = bits.groupBy((F.col("bit") / BITMAP).cast("int").alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP).alias("bits"))
    parts = {row.part: bytes(row.bits) for row in rows.collect()}
    return b"".join(parts.get(i, bytes(BITMAP // 8)) for i in range(BITMAPS))


def _phrase_counts(texts: DataFrame, bitmaps: list[bytes], least: int) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of two words or more that occur at least `least` times."""
    edges = written(_summed(texts.mapInArrow(lambda batches: _counted(batches, _edges(*bitmaps)), COUNTS)
                            .withColumn("words", F.size(F.split("phrase", " ")))), "phrases")
    flow = edges.where(F.col("words") == LONGEST)
    levels = [flow]
    for words in range(LONGEST - 1, 1, -1):
        leaving = flow.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), F.lit(words).alias("words"), "count")
        flow = _summed(leaving.unionByName(edges.where(F.col("words") == words)))
        levels.append(flow)
    return written(reduce(DataFrame.unionByName, (level.where(F.col("count") >= least) for level in levels)), "phrases")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """The language and the words of many pieces at a time, with an empty word behind each piece."""
    held: defaultdict[bytes, list[bytes]] = defaultdict(list)
    room = HELD // 10
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            lang = lang.as_py().encode("utf-8")
            for piece in text.as_py().encode("utf-8").translate(PIECES).split(b"\n"):
                words = piece.split()
                held[lang] += words
                held[lang].append(b"")
                room -= len(words) + 1
                if room <= 0:
                    yield from held.items()
                    held.clear()
                    room = HELD // 10
    yield from held.items()


def _counted(batches: Iterator[pa.RecordBatch], of: Callable[[bytes, list[bytes]], list[bytes]]) -> Iterator[pa.RecordBatch]:
    """How often a task finds what `of(language, words)` gives for the pieces of its texts."""
    held: defaultdict[bytes, Counter[bytes]] = defaultdict(Counter)
    room = HELD
    for lang, words in _pieces(batches):
        found = of(lang, words)
        held[lang].update(found)
        room -= len(found)
        if room <= 0:
            room = HELD - sum(map(len, held.values()))
            if room < HELD // 10:
                yield from _count_rows(held)
                held.clear()
                room = HELD
    yield from _count_rows(held)


def _count_rows(held: dict[bytes, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
    for lang, counts in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.binary()).cast(pa.string()),
                                          pa.array(list(counts), pa.binary()).cast(pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["lang", "phrase", "count"])


def _longer(batches: Iterator[pa.RecordBatch], bitmaps: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    """How often a task finds the bits of phrases one word longer than the bitmaps tell of, if their parts are frequent."""
    common, held, room = _Common(*bitmaps), [], 4 * HELD
    for lang, words in _pieces(batches):
        numbers = common.numbers(lang, words)
        held.append(common.bits(numbers, _followed(common.frequent(numbers)[-1]), len(bitmaps) + 1))
        room -= len(held[-1])
        if room <= 0:
            yield _bit_rows(held)
            held, room = [], 4 * HELD
    if held:
        yield _bit_rows(held)


def _bit_rows(held: list[np.ndarray]) -> pa.RecordBatch:
    bits, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(bits), pa.array(counts)], ["bit", "count"])


def _followed(places: np.ndarray) -> np.ndarray:
    """Those of rising places whose next place is there too."""
    return places[:-1][np.diff(places) == 1]


class _Numbers(dict[bytes, int]):
    """For words of a language their checksums, or 0 for rare ones, by a bitmap of the checksums."""

    def __init__(self, lang: bytes, bitmap: bytes):
        self.lang, self.bitmap = crc32(lang), bitmap

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN:
            self.clear()
        checksum = crc32(word, self.lang)
        bit = checksum % (8 * len(self.bitmap))
        self[word] = number = (checksum or 1) if word and self.bitmap[bit >> 3] >> (bit & 7) & 1 else 0
        return number


class _Common:
    """Where frequent phrases of a language begin, by a bitmap for words, one for pairs and so on."""

    def __init__(self, words: bytes, *longer: bytes):
        self.words, self.size = words, 8 * len(words)
        self.longer = [np.frombuffer(bitmap, np.uint8) for bitmap in longer]
        self.known: dict[bytes, _Numbers] = {}

    def numbers(self, lang: bytes, words: list[bytes]) -> np.ndarray:
        """Each word's number, 0 for rare words and the ends of pieces."""
        if lang not in self.known:
            self.known[lang] = _Numbers(lang, self.words)
        return np.fromiter(map(self.known[lang].__getitem__, words), np.int64, len(words))

    def bits(self, numbers: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        """The bits of the phrases of `length` words that begin at these places."""
        bits = numbers[places]
        for i in range(1, length):
            bits = (bits * MIXED + numbers[places + i]) % self.size
        return bits

    def frequent(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The places where frequent phrases begin: of one word, of two, and so on for each bitmap."""
        found = [np.flatnonzero(numbers)]
        for length, bitmap in enumerate(self.longer, 2):
            places = _followed(found[-1])
            bits = self.bits(numbers, places, length)
            found.append(places[(bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)])
        return found


def _edges(*bitmaps: bytes) -> Callable[[bytes, list[bytes]], list[bytes]]:
    """The longest phrase from each place of a piece whose parts are frequent as far as the bitmaps tell."""
    common = _Common(*bitmaps)

    def edges(lang: bytes, words: list[bytes]) -> list[bytes]:
        found = common.frequent(common.numbers(lang, words))
        while len(found) < LONGEST:
            found.append(_followed(found[-1]))
        lengths = np.zeros(len(words), np.int64)
        for length, places in enumerate(found[1:], 2):
            lengths[places] = length
        starts = np.flatnonzero(lengths)
        return [b" ".join(words[i:i + length]) for i, length in zip(starts.tolist(), lengths[starts].tolist(), strict=True)]

    return edges


def _standing_alone(phrases: DataFrame) -> DataFrame:
    """The phrases that don't pass whole through one longer phrase.

    One more word is enough to look at: where a phrase and a much longer one
    occur equally often, so does each phrase between them.
    """
    first = F.expr("substring_index(phrase, ' ', words - 1)")
    last = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    through = (phrases.where("words > 2").select("lang", F.explode(F.array(first, last)).alias("phrase"), "count")
               .groupBy("lang", "phrase").agg(F.max("count").alias("most")))
    return phrases.join(through, ["lang", "phrase"], "left").where("most IS NULL OR most < count").drop("most")


def _scored(phrases: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their weakest cut; `counts` has every part of them."""
    def occurring(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))

    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
            .select("lang", "phrase", F.col("count").alias("a"), "cut", F.expr("substring_index(phrase, ' ', cut) AS first"),
                    F.expr("substring_index(phrase, ' ', cut - words) AS rest"))
            .join(occurring("first", "l"), ["lang", "first"]).join(occurring("rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    score = F.expr("(1000 * CAST(a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def _best(scored: DataFrame, best: int) -> DataFrame:
    """The first of each language; each of several parts of a language is cut down before they meet."""
    def first(rows: DataFrame, *keys: Column | str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)

    ranked = first(first(scored, "lang", F.xxhash64("phrase") % 64), "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
