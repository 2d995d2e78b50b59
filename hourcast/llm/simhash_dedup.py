"""Near-duplicate texts by SimHash, found with Golay-code keys.

Two 64-bit fingerprints link when they differ in at most three bits. They are
cut into segments of 22, 21 and 21 bits. In the perfect Golay code each
23-bit word is within three bits of exactly one codeword, and for two words at
most one bit apart the nearest codeword of one is within four bits of the
other. So one side is stored under its nearest codeword, the other looks under
its one or six near codewords, and a one-bit error in a segment is no obstacle.

Three errors either spare a segment, and then leave at most one error in one of
the others, or put one error into each. `KEYS` has a key for every such way: a
segment as it is with the codeword of another, or an unharmed half of each
outer segment with the codeword of the middle one. Each key tells about 2^32
fingerprints apart, so few meet by chance, and every pair that meets is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.fingerprints import near_codewords, nearest_codeword, simhashes
from hourcast.llm.tables import in_small_parts, written

MAX_BITS = 3
#: (first bit, bits) of each segment, and of the halves of the outer ones.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
LOW_HALVES, HIGH_HALVES = ((0, 11), (11, 11)), ((43, 10), (53, 11))
#: (pieces that must be equal, number of the segment that may differ in a bit)
KEYS = (*(((SEGMENTS[same],), near) for same in range(3) for near in range(3) if same != near),
        *(((low, high), 1) for low in LOW_HALVES for high in HIGH_HALVES))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield in_small_parts(texts, lambda some: simhashes(some, shingle_words).view(np.int64))

    return of_batches(text)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """(a, b), a < b: all pairs of the distinct values of `fingerprints(fingerprint)` within three bits.

    There are many more keys than fingerprints, which Spark can't estimate. It
    would take their table for a small one and gather it in the driver to
    broadcast it, so the join is told to sort and merge.
    """
    keys = fingerprints.mapInArrow(fingerprint_keys, "key long, fingerprint long, stored boolean")
    stored = keys.where("stored").select("key", F.col("fingerprint").alias("a"))
    looked_up = keys.where("NOT stored").select("key", F.col("fingerprint").alias("b"))
    return (stored.hint("merge").join(looked_up, "key")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for each row: its SimHash and the smallest id it is linked to.

    Links are transitive. Texts with equal fingerprints, among them all texts
    without words and nulls, form one component without being paired up. A
    repeated row stays repeated. Rows with a null id get the component of
    their fingerprint, which is null if no row of it has an id.
    """
    marked = written(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words)
                                 .alias("fingerprint")), "simhash")
    smallest = written(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash")
    components = connected_components(fingerprint_links(smallest.select("fingerprint")))
    classes = (smallest.join(components, smallest.fingerprint == components.node, "left")
               .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
    named = written(classes.groupBy("component").agg(F.min("id").alias("component_id"))
                    .join(classes.drop("id"), "component").drop("component"), "simhash")
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """The rows of `docs` with one row of each near-duplicate group: the one with the smallest id.

    Rows with a null id come last; among rows equal in id, one is kept.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "simhash")
    ranked = numbered.select(F.struct(F.col(f"doc.`{id_column}`").isNull().alias("no_id"),
                                      F.col(f"doc.`{id_column}`").alias("id"), "row").alias("rank"),
                             F.col("row"), F.col(f"doc.`{text_column}`").alias("text"))
    groups = near_duplicates(ranked.select("row", "text"), "row", "text", shingle_words)
    kept = (groups.join(ranked.select("row", "rank"), "row").groupBy("component_id")
            .agg(F.min("rank").alias("rank")).select("rank.row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def fingerprint_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint, stored): the keys each fingerprint is stored under, and those it is looked up by."""
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        segments = [_bits(values, *segment) for segment in SEGMENTS]
        nearest = [nearest_codeword(segment) for segment in segments]
        near = [near_codewords(segment) for segment in segments]
        for kind, (pieces, other) in enumerate(KEYS):
            same = np.full(len(values), kind, np.int64)
            for start, width in pieces:
                same = same << width | _bits(values, start, width)
            yield _key_batch(same, nearest[other], values, True)
            codes, present = near[other]
            for codewords, rows in zip(codes.T, present.T, strict=True):
                yield _key_batch(same[rows], codewords[rows], values[rows], False)


def _bits(values: np.ndarray, start: int, width: int) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)


def _key_batch(same: np.ndarray, codewords: np.ndarray, values: np.ndarray, stored: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(same << 12 | codewords), pa.array(values), pa.array(np.full(len(values), stored))],
                                      ["key", "fingerprint", "stored"])
