"""The language of web pages, from several kinds of evidence joined by Bayes' rule.

The words of the text, the language that the markup declares, the language or
country in the address, and what the rest of the site is written in each say
something, and each is sometimes wrong or missing. How words, declarations and
addresses go with languages is counted over all pages. The prior of a host is
smoothed with that of its domain, and that one with the share among all pages,
so a host with few pages leans on its surroundings.

Every language that markup declares is a possible answer, and each has a
vocabulary of its own commonest words, so rare languages are known by theirs.
Evidence is kept only for the languages that it speaks for; the others share
one low value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import written
from hourcast.llm.url_filter import host_and_path
from hourcast.operators.joins import join_small

WORD = r"[^\W\d_]+"
WORDS_OF_A_LANGUAGE = 1000
#: So many words of a text count as independent evidence; more only settle their mix.
INDEPENDENT_WORDS = 50
#: Languages less likely than the best one by this factor, as a logarithm, are not told apart.
UNLIKELY = 20.0
HOST_STRENGTH, DOMAIN_STRENGTH = 10.0, 100.0
#: Tables of clues up to this size are broadcast.
BROADCAST_CLUES = 50_000
LANGUAGES = "array<struct<language:int,p:double>>"


def visible_text(html: Column) -> Column:
    """Text outside of tags, comments, scripts and styles, in lower case; what is opened and never closed ends with the page."""
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"
    return F.lower(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "))


def declared_language(html: Column) -> Column:
    """The two- or three-letter language of the html tag, empty if none."""
    return F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"(?is)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))


def address_suffix(host: Column, path: Column) -> Column:
    """A language code that opens the path, or else the last label of the host."""
    code = F.lower(F.regexp_extract(path, r"^/([A-Za-z]{2})(?:[-_/]|$)", 1))
    return F.when(code != "", F.concat(F.lit("/"), code)).otherwise(F.regexp_extract(host, r"[^.]*$", 0))


def identify_languages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                       html_column: str = "html") -> DataFrame:
    """(id, host, declared, language, probability) for every row.

    Null or empty pages and addresses are missing evidence; where all is
    missing, the commonest language wins with its share. If no page declares a
    language, it is null with probability 0. Repeated rows are judged alike.
    """
    html = F.col(html_column)
    host, path = host_and_path(F.col(url_column))
    counted = written(pages.select(declared_language(html).alias("declared"), F.split(visible_text(html), r"[^\p{L}]+").alias("words"))
                      .where("declared != ''").select("declared", F.explode("words").alias("word")).where("word != ''")
                      .groupBy("word", "declared").agg(F.count("*").alias("n")), "languages")
    languages = [row.declared for row in counted.select("declared").distinct().orderBy("declared").collect()]  # three letters at most
    if not languages:
        return pages.select(id_column, host.alias("host"), declared_language(html).alias("declared"),
                            F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    words = Words(counted, languages)

    @F.pandas_udf(LANGUAGES)
    def text_evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([words.evidence(text) for text in texts], dtype=object)

    seen = written(pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
                                declared_language(html).alias("declared"), text_evidence(visible_text(html)).alias("text"))
                   .withColumn("suffix", address_suffix(F.col("host"), F.col("path")))
                   .withColumn("domain", F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)), "languages")
    spoken = seen.select("host", "domain", "declared", "suffix", F.explode("text").alias("of")).select("*", "of.*").drop("of")
    overall = np.zeros(len(languages))
    for row in spoken.groupBy("language").agg(F.sum("p").alias("p")).collect():
        overall[row.language] = row.p

    def counts(name: str, rows: DataFrame) -> DataFrame:
        """What the pages with each value of a column are written in."""
        return (rows.where(F.col(name) != "").groupBy(name, "language").agg(F.sum("p").alias("p"))
                .groupBy(name).agg(F.collect_list(F.struct("language", "p")).alias(f"of_{name}")))

    joined = seen
    for name in ("declared", "suffix"):
        clues = written(counts(name, spoken), "languages")
        joined = join_small(joined, clues, name, "left", BROADCAST_CLUES, bound=clues)
    domains = counts("domain", spoken)
    hosts = (counts("host", spoken).join(seen.where("host != ''").select("host", "domain").distinct(), "host")
             .join(domains, "domain").select("host", "of_host", "of_domain"))
    columns = ["id", "host", "declared", "text", "of_declared", "of_suffix", "of_host", "of_domain"]
    judged = joined.join(hosts, "host", "left").select(columns)
    result = f"{id_column} {dict(pages.dtypes)[id_column]}, host string, declared string, language string, probability double"
    return judged.withColumnRenamed("id", id_column).mapInArrow(lambda batches: _judged(batches, languages, overall), result)


class Words:
    """How much more often than by chance each language has a word, for the commonest words of every language."""

    def __init__(self, counted: DataFrame, languages: list[str]):
        order = Window.partitionBy("declared").orderBy(F.desc("n"), "word")
        common = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WORDS_OF_A_LANGUAGE)
        rows = counted.join(common.select("word").distinct(), "word", "left_semi").orderBy("word").collect()
        number = {language: i for i, language in enumerate(languages)}
        self.places: dict[str, int] = {}
        for row in rows:
            self.places.setdefault(row.word, len(self.places))
        self.language = np.array([number[row.declared] for row in rows])
        counts = np.array([row.n for row in rows], float)
        self.gain = np.log(counts + 0.5) - np.log(0.5)
        self.edges = np.searchsorted(np.array([self.places[row.word] for row in rows]), np.arange(len(self.places) + 1))
        self.rare = np.log(0.5 / (np.bincount(self.language, counts, len(languages)) + 0.5 * len(self.places)))

    def evidence(self, text: str) -> list[dict] | None:
        """The likely languages of a text by its known words, which count as INDEPENDENT_WORDS at most."""
        known = [(self.places[word], n) for word, n in Counter(re.findall(WORD, text)).items() if word in self.places]
        if not known:
            return None
        words, counts = np.array(known).T
        sizes = self.edges[words + 1] - self.edges[words]
        entries = np.arange(sizes.sum()) + np.repeat(self.edges[words] - np.cumsum(sizes) + sizes, sizes)
        sums = np.bincount(self.language[entries], self.gain[entries] * np.repeat(counts, sizes), len(self.rare)) + counts.sum() * self.rare
        return _likely(sums * min(1.0, INDEPENDENT_WORDS / counts.sum()))


def _likely(logs: np.ndarray) -> list[dict]:
    shares = np.exp(logs - logs.max())
    shares /= shares.sum()
    return [{"language": int(i), "p": float(shares[i])} for i in np.flatnonzero(logs > logs.max() - UNLIKELY)]


def _judged(batches: Iterator[pa.RecordBatch], languages: list[str], overall: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The likeliest language of each page: prior of its host times what text, declaration and address say."""
    share = (overall + 1) / (overall.sum() + len(overall))

    def dense(entries: list[dict] | None, other: float = 0.0) -> np.ndarray:
        values = np.full(len(share), other)
        for entry in entries or ():
            values[entry["language"]] = entry["p"]
        return values

    for batch in batches:
        found = []
        for row in batch.select(["text", "of_declared", "of_suffix", "of_host", "of_domain"]).to_pylist():
            domain, host = dense(row["of_domain"]), dense(row["of_host"])
            domain = (domain + DOMAIN_STRENGTH * share) / (domain.sum() + DOMAIN_STRENGTH)
            weight = (host + HOST_STRENGTH * domain) / (host.sum() + HOST_STRENGTH)
            for clue in (row["of_declared"], row["of_suffix"]):
                if clue:
                    weight = weight * (dense(clue) + share) / (overall + 1)
            if row["text"]:
                weight = weight * dense(row["text"], np.exp(-UNLIKELY))
            best = int(weight.argmax())
            found.append((languages[best], float(weight[best] / weight.sum())))
        language, probability = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(language, pa.string()), pa.array(probability, pa.float64())],
                                         [batch.schema.names[0], "host", "declared", "language", "probability"])
