"""Allow and block rules for page addresses, matched by one bit-parallel automaton.

A rule is a glob over the canonical address, `.host/path`: the host in lower
case with a dot before it, the path without query and fragment. `*` stands for
any run of characters but `/`, `**` for any run. All rules run at once: each
owns a stretch of bits in a few 64-bit words, a bit says how far the rule has
matched, and one shift and two masks a character move all of them (Shift-And,
with self-loops for the wildcards). A batch of addresses is stepped together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import ascii_lower


@dataclass(frozen=True)
class UrlRule:
    """`name` is reported where the rule decides; of the rules that match, the one of highest rank decides, the first on a tie."""

    glob: str
    verdict: str
    name: str | None = None
    rank: int = 0


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for `host/path`: that host and its subdomains, below that path; longer ones outrank shorter."""
    return UrlRule(f"*.{site}**", verdict, site, len(site))


#: Sites with an editorial decision, then words in a host that mark advertising and gambling.
DEFAULT_RULES = (
    site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"),
    *(UrlRule(glob, "block") for glob in (
        "*.ads.**", "*.ads-*", "*.ads-*/**", "*-ads.**", "*.adserver*.**", "*casino*", "*casino*/**",
        "*.poker*.**", "*-track.**", "*.tracker.**", "*.betting*.**")),
)


class GlobAutomaton:
    """Which of many globs match whole byte strings."""

    def __init__(self, globs: list[str]):
        parsed = [_parse(glob) for glob in globs]
        starts = np.cumsum([0, *(len(steps) + 1 for steps, _ in parsed)])
        self.words = int(starts[-1]) // 64 + 1
        self.advance = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.first = np.zeros(self.words, np.uint64)
        self.ends = []
        for start, (steps, loops) in zip(starts.tolist(), parsed, strict=False):
            self.first[start // 64] |= np.uint64(1 << start % 64)
            for i, byte in enumerate(steps, start + 1):
                self.advance[byte, i // 64] |= np.uint64(1 << i % 64)
            for offset, crosses_slash in loops.items():
                i = start + offset
                stays = np.ones(256, bool)
                stays[ord("/")] = crosses_slash
                self.stay[stays, i // 64] |= np.uint64(1 << i % 64)
            self.ends.append(start + len(steps))

    def matches(self, strings: list[bytes]) -> np.ndarray:
        """A row for each string, a column for each glob. Strings leave the loop as they end, longest last."""
        order = np.argsort([-len(s) for s in strings], kind="stable")
        sizes = np.array([len(strings[i]) for i in order], np.int64)
        offsets = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(strings[i] for i in order), np.uint8)
        state = np.tile(self.first, (len(strings), 1))
        for position in range(int(sizes[0]) if len(sizes) else 0):
            live = np.searchsorted(-sizes, -position, side="left")
            now, byte = state[:live], text[offsets[:live] + position]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.advance[byte] | now & self.stay[byte]
        found = np.empty((len(strings), len(self.ends)), bool)
        for column, end in enumerate(self.ends):
            found[order, column] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)
        return found


def _parse(glob: str) -> tuple[bytes, dict[int, bool]]:
    """The glob's literal bytes, and after how many of them there is a wildcard that may or may not cross `/`."""
    literal, loops = bytearray(), {}
    for part in re.findall(rb"\*+|[^*]+", glob.encode()):
        if part.startswith(b"*"):
            loops[len(literal)] = part != b"*"
        else:
            literal += part
    return bytes(literal), loops


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`: the host in lower case, and the path up to a query or fragment; both empty without it."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[UrlRule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row; rule is null where no named rule decides.

    An address that is null, empty or without `://` has an empty host and path
    and gets the default verdict unless a rule matches the bare dot. Repeated
    rows are judged alike.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    by_rank = sorted(range(len(rules)), key=lambda i: -rules[i].rank)

    @F.pandas_udf("int")
    def deciding_rule(addresses: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in addresses:
            found = automaton.matches([x.encode("utf-8", "surrogatepass") for x in batch])[:, by_rank]
            yield pd.Series(np.where(found.any(axis=1), np.array(by_rank)[found.argmax(axis=1)], -1))

    host, path = host_and_path(F.col(url_column))
    judged = (pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
              .withColumn("decided", deciding_rule(F.concat(F.lit("."), "host", "path"))))
    names, verdicts = F.array(*(F.lit(r.name) for r in rules)), F.array(*(F.lit(r.verdict) for r in rules))
    return judged.select(id_column, "host", "path", F.get(names, "decided").alias("rule"),
                         F.coalesce(F.get(verdicts, "decided"), F.lit(default)).alias("verdict"))
