"""Quality of texts by weak supervision: rules vote or abstain, and their learned reliability decides.

All-must-pass filters drop a text for one odd figure. Here each rule of
`voting_rules` says good, bad or nothing, expectation-maximisation estimates
how reliable each rule is from the agreement of all texts, and a text stays if
it is probably good. Two plain limits on length and repetition still hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import UPPER, written
from hourcast.llm.weak_labels import fit_votes

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of these languages: English, German, French and Spanish.
KNOWN_LANGUAGES = ("en", "de", "fr", "es")
FUNCTION_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con del el es esta las los no para por se su y"
).split()
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _vote(good: Column | None, bad: Column) -> Column:
    vote = F.when(bad, 0)
    return vote if good is None else vote.when(good, 1)


def measured(docs: DataFrame, text_column: str = "text", carried: tuple[str, ...] = ("*",),
             language_column: str | None = None) -> DataFrame:
    """The `carried` columns of `docs` as a struct `doc`, with counts taken over the whole text.

    Words are runs without ASCII white space; null and empty texts have none.
    n_dup_lines counts lines with a word that equal an earlier line of the
    text, n_repeat_words the words inside three-word windows that occur twice
    or more in it. known_language says whether the text is declared to be in
    one of KNOWN_LANGUAGES.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    bare = F.btrim("text", F.lit(SPACE))
    full_lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    word_at = lambda i: F.get("words", i)
    windows = F.when(F.size("words") >= 3, F.transform(
        F.slice(F.col("words"), F.lit(1), F.size("words") - 2),
        lambda word, i: F.struct(F.concat_ws(" ", word, word_at(i + 1), word_at(i + 2)).alias("words"), i.alias("at"))))
    same = lambda window, i: F.coalesce(F.get("windows", i)["words"] == window["words"], F.lit(False))
    repeated = F.filter("windows", lambda window, i: same(window, i - 1) | same(window, i + 1))
    covered = F.transform("repeated", lambda at, i: F.coalesce(F.least(F.get("repeated", i + 1) - at, F.lit(3)), F.lit(3)))
    known = F.coalesce(F.col(language_column).isin(*KNOWN_LANGUAGES), F.lit(False)) if language_column else F.lit(False)
    return (docs.select(F.struct(*carried).alias("doc"), text, known.alias("known_language"))
            .withColumn("words", F.when(bare == "", F.array().cast("array<string>"))
                        .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")))
            .withColumn("full_lines", full_lines)
            .select("doc", "words", "known_language",
                    F.size("words").cast("long").alias("n_words"),
                    (F.char_length("text") - _count(F.col("text"), SPACE)).cast("long").alias("word_chars"),
                    _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
                    (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
                    F.size("full_lines").cast("long").alias("n_lines"),
                    F.size(F.filter("words", lambda word: word.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
                    F.size(F.split("text", r"[\p{L}\p{N}][.?!]+(?=\s|$)")).cast("long").alias("n_sentences"),
                    _count(F.col("text"), UPPER).cast("long").alias("n_capitals"),
                    _count(F.col("text"), "!?").cast("long").alias("n_shouts"))
            .withColumn("windows", F.sort_array(windows)).drop("words")
            .withColumn("repeated", F.sort_array(F.transform(repeated, lambda window: window["at"]))).drop("windows")
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")).drop("repeated"))


def voting_rules() -> dict[str, Column]:
    """The vote of each rule, from the counts of `measured`.

    Marks of prose speak for a text or against it. Marks of junk speak only
    against it: their absence proves nothing. Likewise a lack of function words
    says something only in languages whose function words are known.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    per_word = lambda count: F.try_divide(F.col(count), words)
    return {
        "function_words": _vote(per_word("n_function_words") >= 0.15, F.col("known_language") & (per_word("n_function_words") < 0.05)),
        "sentences": _vote(per_word("n_sentences").between(0.02, 0.3), ~per_word("n_sentences").between(0.01, 0.5)),
        "word_length": _vote(None, ~F.try_divide(chars, words).between(2, 12)),
        "symbols": _vote(None, per_word("n_symbols") > 0.2),
        "capitals": _vote(None, F.try_divide(F.col("n_capitals"), chars) > 0.3),
        "shouts": _vote(None, per_word("n_shouts") > 0.3),
        "stale_phrases": _vote(None, per_word("n_repeat_words") > 0.3),
        "stale_lines": _vote(None, F.try_divide(F.col("n_dup_lines"), F.col("n_lines")) > 0.3),
    }


def judge_quality(docs: DataFrame, text_column: str = "text", carried: tuple[str, ...] = ("*",),
                  least_probability: float = 0.5, language_column: str | None = None) -> DataFrame:
    """One row for each of `docs`, its `carried` columns in struct `doc`, with its counts, votes, quality_probability, base_failed and kept.

    base_failed marks texts of under 50 words and texts with over half of
    their words in repeated phrases; they are never kept. Rules have no vote
    on null and empty texts except the one on length. Repeated rows are judged
    alike and each counts as evidence; an empty table gives an empty result.
    `language_column` may hold language codes; null is an unknown language.
    """
    rules = voting_rules()
    voted = written(measured(docs, text_column, carried, language_column).withColumns(rules), "quality")
    model = fit_votes(voted, tuple(rules), prior=0.8)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (voted.withColumn("quality_probability", model.probability())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality_probability") >= least_probability)))
