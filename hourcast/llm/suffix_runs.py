"""Sorted runs of sampled suffixes: sampling, front coding, and a merge that keeps known common prefixes.

Sorting every suffix of a large corpus is out of reach, and not needed to find
long repeats. Of all windows of `length` bytes, each picks one anchor among
its first positions, by content alone, so equal windows pick the same one.
Only the suffixes at anchors, some in a hundred positions, are sorted.

A suffix stands in a run as a short key: checksums of its first part and of all
that matters of it. Suffixes that begin alike share the beginning of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

GRAM = 8
KEY_BYTES = 16
#: What a merge says of a key: it occurs again, this one is the first, and its first half comes with other second halves.
REPEATED, FIRST, MIXED = 1, 2, 4


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, and the first and last window start that pick each.

    A window picks the least hash of an eight-byte gram that begins in its
    first half, the leftmost on a tie.
    """
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    span = length // 2
    text = np.frombuffer(data, np.uint8)
    grams = np.zeros(windows + span - 1, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | text[k:k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:windows], least[span - reach:span - reach + windows])
    picked = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
    return picked[first], first, np.append(first[1:], windows) - 1


def sampled_suffixes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows that pick each anchor, and its key.

    The key's first half is a checksum of what these windows have in common
    at least, the core; the second half one of all that they cover.
    """
    positions, first, last = anchors(data, length)
    core, digest = length - length // 2 + 1, xxhash.xxh3_64_digest
    keys = b"".join([digest(data[a:a + core]) + digest(data[i:j + length], 1)
                     for a, i, j in zip(positions.tolist(), first.tolist(), last.tolist(), strict=True)])
    return first, last, np.frombuffer(keys, f"S{KEY_BYTES}")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings known to share `known` bytes."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(strings: Sequence[bytes]) -> tuple[bytes, bytes]:
    """Sorted strings of one length as the lengths they share with the one before, and the rest of each."""
    if not len(strings):
        return b"", b""
    array = np.asarray(strings)
    rows = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1)
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    differ[1:, :-1] = rows[1:] != rows[:-1]
    shared = differ.argmax(axis=1)
    return shared.astype(np.uint8).tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: bytes, tails: bytes, width: int = KEY_BYTES) -> list[bytes]:
    own = np.arange(width) >= np.frombuffer(shared, np.uint8)[:, None]
    rows = np.zeros(own.shape, np.uint8)
    rows[own] = np.frombuffer(tails, np.uint8)
    # Each byte that a string shares stands in the last one before it that has its own.
    source = np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0), axis=0)
    data = np.take_along_axis(rows, source, axis=0).tobytes()
    return [data[i:i + width] for i in range(0, len(data), width)]


def merge_runs(runs: Sequence[tuple[bytes, Sequence[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (shared lengths, strings): (bytes shared with the output before, run, place in the run).

    A loser tree holds at each node the run that lost there and how much its
    head shares with the winner. Of two heads, the one that shares more with
    the last output comes first, without a look at the strings; only on a tie
    are they compared, from the first unknown byte on.
    """
    count = max(1, len(runs))
    place, known = [0] * count, [0] * count
    heads: list[bytes | None] = [strings[0] if len(strings) else None for _, strings in runs]
    heads += [None] * (count - len(heads))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length is then that with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = common_prefix(x, y, known[a])
        winner, loser = (a, b) if x[same:same + 1] <= y[same:same + 1] else (b, a)
        known[loser] = same
        return winner, loser

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while heads[best] is not None:
        yield known[best], best, place[best]
        shared, strings = runs[best]
        place[best] += 1
        if place[best] < len(strings):
            heads[best], known[best] = strings[place[best]], shared[place[best]]
        else:
            heads[best] = None
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def judge_runs(runs: Sequence[tuple[bytes, bytes, np.ndarray]], width: int) -> list[np.ndarray]:
    """Merge front-coded runs of different keys, and say of each key if it is REPEATED, FIRST or MIXED.

    A run is (shared lengths, rests, whether the key occurs more than once in it).
    """
    merged = np.fromiter((x for row in merge_runs([(shared, front_decode(shared, tails, width)) for shared, tails, _ in runs])
                          for x in row), np.int64).reshape(-1, 3)
    same, run, place = merged.T
    again = same == width
    again[:1] = False
    flags = FIRST * ~again | REPEATED * (again | np.append(again[1:], False)[:len(again)])
    group = np.cumsum(same < width // 2)
    mixed = np.bincount(group, (same >= width // 2) & ~again, minlength=len(group) + 2) > 0
    flags |= MIXED * mixed[group]
    starts = np.cumsum([0, *(len(shared) for shared, *_ in runs)])
    result = np.zeros(starts[-1], np.uint8)
    result[starts[run] + place] = flags
    result |= REPEATED * np.concatenate([np.zeros(0, np.uint8), *(many for *_, many in runs)]).astype(np.uint8)
    return np.split(result, starts[1:-1])
