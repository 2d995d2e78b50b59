"""Personal data in texts: exact patterns, and a span classifier trained without labelled spans.

E-mail and network addresses, card and phone numbers that pass their checks
always count. Looser candidates (secrets, bank accounts, identity numbers) are
judged. Three kinds of labelers vote on every candidate: its form, lists of
known beginnings and ends, and the words before it.
Expectation-maximisation estimates their reliability from all candidates, and
its probabilities train a logistic regression on the spans' features, which
decides on the looser ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written
from hourcast.llm.weak_labels import fit_votes

# Repetitions are possessive and the starts of runs anchored where that leaves
# the matches as they are: long runs then take linear time and no deep stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
NETWORK_ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+"
BANK_ACCOUNT = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"
IDENTITY_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

CONTEXT_CHARS = 30
CUES = (r"(?i)(?:mail|contact|write to|phone|call|tel|mobile|fax|card|visa|account|iban|bank|ip|host|server|address"
        r"|token|key|secret|password|passwd|bearer|ssn|social security|identity)\W*(?:is|no|number)?\W*$")
COUNTER_CUES = r"(?i)(?:version|section|chapter|figure|table|page|isbn|doi|commit|sha|checksum|md5|order|item|part)\W*(?:is|no|number)?\W*$"
VOTES = ("form", "known", "context")
FEATURES = ("mixed", "long", "quoted", "assigned", "cue", "counter_cue", "known_start")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double, less nine above nine."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_byte(part: Column) -> Column:
    bare = F.ltrim(part, F.lit("0"))
    return (F.char_length(bare) < 3) | ((F.char_length(bare) == 3) & (bare <= "255"))


def _length_between(value: Column, low: int, high: int) -> Column:
    return F.char_length(_digits(value)).between(low, high)


#: (kind, whether a match that passes always counts, pattern, cheap guard, check)
KINDS: tuple[tuple[str, bool, str, str, Callable[[Column], Column]], ...] = (
    ("email", True, EMAIL, "@", lambda v: F.lit(True)),
    ("ip", True, NETWORK_ADDRESS, ".", lambda v: F.forall(F.split(v, r"\."), _is_byte)),
    ("card", True, CARD, "", lambda v: _length_between(v, 16, 19) & _passes_luhn(v)),
    ("phone", True, PHONE, "+", lambda v: _length_between(v, 8, 15)),
    ("secret", False, SECRET, "", lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")),
    ("bank_account", False, BANK_ACCOUNT, "", lambda v: F.lit(True)),
    ("identity_number", False, IDENTITY_NUMBER, "-", lambda v: ~v.rlike("^(?:000|666|9)")),
)


def _matches(text: Column, rank: int, pattern: str, guard: str, passes: Callable[[Column], Column]) -> Column:
    """Leftmost, non-overlapping matches that pass their check, with their places in characters and what stands before."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = lambda state, pair: F.struct(
        (state["at"] + F.char_length(pair["before"]) + F.char_length(pair["value"])).alias("at"),
        F.concat(state["spans"], F.array(F.struct(
            F.lit(rank).alias("kind"), (state["at"] + F.char_length(pair["before"])).alias("start"),
            (state["at"] + F.char_length(pair["before"]) + F.char_length(pair["value"])).alias("end"),
            pair["value"].alias("value"), F.right(pair["before"], F.lit(CONTEXT_CHARS)).alias("context")))).alias("spans"))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int,value:string,context:string>>")
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("before"), values.alias("value"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda state: state["spans"])
    present = text.contains(guard) & text.rlike(pattern) if guard else text.rlike(pattern)
    return F.when(present, F.filter(found, lambda span: passes(span["value"]))).otherwise(nothing)


def candidate_spans(text: Column) -> Column:
    """All spans of all kinds, in the order of KINDS, then of place; ends are exclusive, null texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_matches(text, rank, pattern, guard, passes)
                      for rank, (_, _, pattern, guard, passes) in enumerate(KINDS)))


def _features(span: Column) -> dict[str, Column]:
    value, context = span["value"], span["context"]
    return {
        "mixed": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        "long": F.char_length(value) >= 32,
        "quoted": context.rlike("[\"']$"),
        "assigned": context.rlike("[=:]\\s*[\"']?$"),
        "cue": context.rlike(CUES),
        "counter_cue": context.rlike(COUNTER_CUES),
        "known_start": value.rlike(r"^(?:sk-|pk-|ghp_|AKIA|eyJ|xox|[3-6][0-9]{15}$|\+(?:1|33|34|44|49)\b)|\.(?:com|org|net|edu)$"),
    }


def _votes(span: Column) -> dict[str, Column]:
    feature, always = _features(span), F.array(*(F.lit(kind[1]) for kind in KINDS))
    return {
        "form": F.when(F.get(always, span["kind"]) | feature["mixed"] & (feature["quoted"] | feature["assigned"]), 1)
                 .when(~feature["mixed"] & ~feature["quoted"], 0),
        "known": F.when(feature["known_start"], 1).when(span["value"].rlike(r"^(.)\1+$|^(?:0?1?2345|127\.|0\.|10\.|192\.168\.)"), 0),
        "context": F.when(feature["cue"] | feature["assigned"], 1).when(feature["counter_cue"], 0),
    }


def train_span_classifier(spans: DataFrame) -> Callable[[Column], Column]:
    """From all candidates `spans(span)`, a function from a span to its probability of being personal data.

    Spans alike in votes and features are counted together first, so the fit
    runs on a table of bounded size. Without candidates the probability is a half.
    """
    votes, features = _votes(F.col("span")), _features(F.col("span"))
    alike = written(spans.select(*(c.alias(n) for n, c in votes.items()),
                                 *(c.cast("double").alias(n) for n, c in features.items()))
                    .groupBy(*VOTES, *FEATURES).agg(F.count("*").alias("spans")).coalesce(1), "personal_data")
    if alike.isEmpty():
        return lambda span: F.lit(0.5)
    judged = alike.withColumn("probability", fit_votes(alike, VOTES, weight="spans").probability())
    weighted = judged.select(*FEATURES, F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("spans") * F.col("probability")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("spans") * (1 - F.col("probability"))).alias("weight")))))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25, standardization=False).fit(rows)
    weights, bias = model.coefficients.toArray().tolist(), float(model.intercept)

    def probability(span: Column) -> Column:
        terms = (F.when(c, w).otherwise(0.0) for c, w in zip(_features(span).values(), weights, strict=True))
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(bias))))

    return probability


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least_probability: float = 0.5) -> DataFrame:
    """(id, spans) for every row; a span has kind, start, end, value and always (it passed an exact check).

    Places count characters, ends are exclusive. Rows without text have an
    empty list; repeated rows each get theirs.
    """
    found = written(docs.select(F.col(id_column), candidate_spans(F.col(text_column)).alias("spans")), "personal_data")
    probability = train_span_classifier(found.select(F.explode("spans").alias("span")))
    return found.select(id_column, _decided(F.col("spans"), probability, least_probability).alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text", least_probability: float = 0.5) -> DataFrame:
    """`docs` with each span of personal data replaced by its kind in brackets, such as [EMAIL].

    Of overlapping spans the first counts, the longer one if they start
    together. Null texts stay null; other columns and the number of rows stay.
    """
    found = written(docs.select(F.struct("*").alias("doc"), candidate_spans(F.col(text_column)).alias("spans")), "personal_data")
    probability = train_span_classifier(found.select(F.explode("spans").alias("span")))
    spans = F.array_sort(F.transform(_decided(F.col("spans"), probability, least_probability), lambda span: F.struct(
        span["start"].alias("start"), (-span["end"]).alias("minus_end"), span["kind"].alias("kind"))))
    text = F.col(f"doc.`{text_column}`")
    piece = lambda start, end: F.substring(text, start + 1, end - start)
    step = lambda state, span: F.when(span["start"] < state["at"], state).otherwise(F.struct(
        (-span["minus_end"]).alias("at"),
        F.concat(state["text"], piece(state["at"], span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("text")))
    masked = F.aggregate("sorted", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda state: F.concat(state["text"], piece(state["at"], F.char_length(text))))
    return (found.withColumn("sorted", spans)
            .select(F.col("doc").withField(f"`{text_column}`", F.when(F.size("sorted") > 0, masked).otherwise(text)).alias("doc"))
            .select("doc.*"))


def _decided(spans: Column, probability: Callable[[Column], Column], least: float) -> Column:
    names, always = F.array(*(F.lit(kind[0]) for kind in KINDS)), F.array(*(F.lit(kind[1]) for kind in KINDS))
    kept = F.filter(spans, lambda span: F.get(always, span["kind"]) | (probability(span) >= least))
    return F.transform(kept, lambda span: F.struct(
        F.get(names, span["kind"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        span["value"].alias("value"), F.get(always, span["kind"]).alias("always")))
