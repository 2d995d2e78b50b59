"""SimHash fingerprints of whole texts, and the Golay code that gives them join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
import xxhash

#: Generator polynomial of the perfect binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
GOLAY_LENGTH = 23
SHINGLE_SEED = 42


def simhashes(texts: Sequence[str | None], shingle_words: int = 3) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, repeats included.

    A-Z count as a-z, words are runs without ASCII white space, and a shingle
    is its words joined by spaces. A text with fewer words than a shingle is
    one shingle; one without words, or null, has the fingerprint zero.
    """
    digest, join, join_digests = xxhash.xxh64_digest, b" ".join, b"".join
    digests: list[bytes] = []  # those of each text as one string
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False) if len(words) > shingle_words else [words] * bool(words)
        digests.append(join_digests([digest(join(shingle), SHINGLE_SEED) for shingle in shingles]))
        sizes[i] = len(digests[-1]) // 8
    return majority_bits(np.frombuffer(join_digests(digests), ">u8").astype(np.uint64), sizes)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of `sizes[i]` hashes, the number whose bits are set in over half of them.

    Eight counters share a 64-bit lane, one byte each, so at most 255 hashes
    are summed before the counters are widened.
    """
    result = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    ends = np.cumsum(sizes[full])
    blocks = -(-sizes[full] // 255)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(ends - sizes[full], blocks) + 255 * within
    lanes = np.uint64(0x0101010101010101)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, starts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_block)
        over = 2 * counts > sizes[full][:, None]
        for byte in range(8):
            result[full] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return result


def golay_syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator; zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(GOLAY_LENGTH - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@cache
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome: the error patterns of up to four bits, fewest bits first, and how many there are.

    The code is perfect: each syndrome has one pattern of up to three bits.
    Where that one has three bits, five patterns of four bits join it.
    """
    patterns = np.zeros((2048, 6), np.int64)
    count = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(GOLAY_LENGTH), weight)], np.int64)
        for syndrome, error in zip(golay_syndromes(errors).tolist(), errors.tolist(), strict=True):
            patterns[syndrome, count[syndrome]] = error
            count[syndrome] += 1
    return patterns, count


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The index (its 12 information bits) of the one codeword within three bits of each word."""
    return (words ^ golay_errors()[0][golay_syndromes(words), 0]) >> 11


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all codewords within four bits: six columns and a mask of those that exist.

    For words one bit apart, the nearest codeword of either is among these of
    the other.
    """
    patterns, count = golay_errors()
    syndromes = golay_syndromes(words)
    return (words[:, None] ^ patterns[syndromes]) >> 11, np.arange(6) < count[syndromes][:, None]
