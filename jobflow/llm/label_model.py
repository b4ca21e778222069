"""A weak supervision label model that estimates the accuracy of labelling rules without ground truth.

Each document is either good or junk, and rules are conditionally independent given that class. Each rule has a
separate accuracy per class, since a rule that detects one kind of junk passes all other kinds. Abstentions carry
no information. Expectation-maximisation (EM) needs only the document count per vote pattern, which Spark
aggregates over the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

GOOD, ABSTAIN, JUNK = 1, 0, -1
# Limits the vote patterns collected to the driver to 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 11

# Priors, and their weight as a pseudo-count of documents. They determine which of the two classes is the
# good one, and prevent a tiny or entirely clean corpus from being split into two classes.
_SHARE_GOOD = 0.8
_ACCURACY_ON_GOOD = 0.98
_ACCURACY_ON_JUNK = 0.35
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents and each rule's accuracy per class."""

    share_good: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_junk: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good vs. junk) of each vote."""
        return [
            {
                GOOD: log(good_acc / (1 - junk_acc)),
                ABSTAIN: 0.0,
                JUNK: log((1 - good_acc) / junk_acc),
            }
            for good_acc, junk_acc in zip(self.accuracy_on_good, self.accuracy_on_junk)
        ]

    def prior_log_odds(self) -> float:
        return log(self.share_good / (1 - self.share_good))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for i, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[i] == GOOD, weights[GOOD])
                .when(votes[i] == JUNK, weights[JUNK])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-6
) -> LabelModel:
    """Fit the model to the ``votes`` array column of all rows using EM. Empty input returns the priors."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules may vote")
    patterns = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    model = LabelModel(
        _SHARE_GOOD, (_ACCURACY_ON_GOOD,) * n_rules, (_ACCURACY_ON_JUNK,) * n_rules
    )
    posteriors = _e_step(model, patterns)
    for _ in range(max_steps):
        model = _m_step(patterns, posteriors, n_rules)
        prev_posteriors, posteriors = posteriors, _e_step(model, patterns)
        if all(
            abs(new - old) < tolerance for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _e_step(
    model: LabelModel, patterns: Sequence[tuple[tuple[int, ...], int]]
) -> list[float]:
    prior = model.prior_log_odds()
    evidence = model.evidence()
    log_odds = [
        prior + sum(weights[vote] for weights, vote in zip(evidence, votes))
        for votes, _ in patterns
    ]
    return [1 / (1 + exp(-x)) for x in log_odds]


def _m_step(
    patterns: Sequence[tuple[tuple[int, ...], int]],
    posteriors: list[float],
    n_rules: int,
) -> LabelModel:
    good_counts = [count * p_good for (_, count), p_good in zip(patterns, posteriors)]
    junk_counts = [
        count * (1 - p_good) for (_, count), p_good in zip(patterns, posteriors)
    ]

    def estimate_accuracy(
        rule: int, expected_counts: list[float], correct_vote: int, prior: float
    ) -> float:
        vote_counts = {GOOD: 0.0, ABSTAIN: 0.0, JUNK: 0.0}
        for (votes, _), count in zip(patterns, expected_counts):
            vote_counts[votes[rule]] += count
        return _smoothed_proportion(
            vote_counts[correct_vote], vote_counts[-correct_vote], prior
        )

    return LabelModel(
        _smoothed_proportion(sum(good_counts), sum(junk_counts), _SHARE_GOOD),
        tuple(
            estimate_accuracy(rule, good_counts, GOOD, _ACCURACY_ON_GOOD)
            for rule in range(n_rules)
        ),
        tuple(
            estimate_accuracy(rule, junk_counts, JUNK, _ACCURACY_ON_JUNK)
            for rule in range(n_rules)
        ),
    )


def _smoothed_proportion(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
