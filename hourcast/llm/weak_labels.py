"""Learning how far to trust noisy rules from how they agree, without labelled rows.

Each rule votes 1, votes 0 or abstains (null). A hidden class is assumed
behind each row, and rules are taken to err independently given the class.
Expectation-maximisation then finds how often each rule votes 1, votes 0 and
abstains in each class, so a rule that only ever votes 0 counts too. Rows enter only through the counts of their vote patterns, at most
3 ** rules of them, so the rounds run on a table of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import written

VOTES = (1, 0, None)


@dataclass(frozen=True)
class VoteModel:
    """The share of class 1, and for each rule the chance of each of VOTES, in class 1 and in class 0."""

    rules: tuple[str, ...]
    prior: float
    chances: tuple[tuple[tuple[float, ...], tuple[float, ...]], ...]

    def probability(self) -> Column:
        """The posterior probability of class 1, from the vote columns named by `rules`."""
        evidence = [F.lit(log(self.prior / (1 - self.prior)))]
        for rule, (one, zero) in zip(self.rules, self.chances, strict=True):
            yes, no, abstain = (log(a / b) for a, b in zip(one, zero, strict=True))
            evidence.append(F.when(F.col(rule) == 1, yes).when(F.col(rule) == 0, no).otherwise(abstain))
        return 1 / (1 + F.exp(-reduce(add, evidence)))

    def accuracies(self) -> dict[str, float]:
        """For each rule, how often its votes are right where it does not abstain."""
        return {rule: (self.prior * one[0] + (1 - self.prior) * zero[1])
                / (self.prior * (one[0] + one[1]) + (1 - self.prior) * (zero[0] + zero[1]))
                for rule, (one, zero) in zip(self.rules, self.chances, strict=True)}


def fit_votes(votes: DataFrame, rules: tuple[str, ...], prior: float = 0.5, accuracy: float = 0.8,
              rounds: int = 20, strength: float = 2.0, weight: str | None = None) -> VoteModel:
    """Estimate a `VoteModel` from the vote columns `rules` of all rows; `weight` may name a column of row counts.

    `prior` and `accuracy` are the first guess, which also settles which class
    is called 1. `strength` imaginary rows that follow the guess keep chances
    off zero; an empty table returns the guess itself.
    """
    patterns = written(votes.groupBy(*rules).agg((F.sum(weight) if weight else F.count("*")).alias("rows_alike")).coalesce(1), "weak_labels")
    guess = ((accuracy / 2, (1 - accuracy) / 2, 0.5), ((1 - accuracy) / 2, accuracy / 2, 0.5))
    model = VoteModel(rules, prior, (guess,) * len(rules))
    for _ in range(rounds):
        in_one = F.col("rows_alike") * F.col("in_one")
        in_zero = F.col("rows_alike") * (1 - F.col("in_one"))
        sums = [F.sum(F.when(F.col(rule).eqNullSafe(vote), share).otherwise(0.0))
                for rule in rules for share in (in_one, in_zero) for vote in VOTES]
        totals = patterns.withColumn("in_one", model.probability()).agg(F.sum(in_one), F.sum(in_zero), *sums).first()
        if totals[0] is None:
            return model
        one, zero, *rest = totals
        counts = [rest[i:i + 3] for i in range(0, len(rest), 3)]
        chances = [tuple((n + strength * g) / (sum(of) + strength) for n, g in zip(of, guess[i % 2], strict=True))
                   for i, of in enumerate(counts)]
        before = model
        model = VoteModel(rules, (one + strength * prior) / (one + zero + strength),
                          tuple(zip(chances[::2], chances[1::2], strict=True)))
        if abs(model.prior - before.prior) < 1e-6:
            break
    return model
