"""Quality filtering by weak supervision.

Each rule votes good or bad, or abstains when its metric is inconclusive. No labels are needed:
expectation-maximisation learns from the rules' agreement how accurate each is on good and on bad documents
(Dawid and Skene, 1979). Documents are filtered on their posterior probability of being good, so one noisy
rule cannot reject a document as it would if all had to pass.

The model depends only on a document's votes. Spark counts the vote patterns of the whole corpus, and the
model is fitted on those counts, of which there are at most ``3 ** n_rules``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from larder.llm.signals import with_signals
from larder.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Pseudo-counts of (successes, failures) that smooth the estimates on a small corpus: most documents are good,
# a rule rarely votes against a good one, and it detects only some kinds of bad ones.
PRIOR_GOOD_SHARE = (8, 2)
PRIOR_ACCURACY_ON_GOOD = (19, 1)
PRIOR_ACCURACY_ON_BAD = (3, 7)
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class QualityRule:
    """A labelling function on the ratio of two signals: good within ``good``, bad outside ``tolerable``, else abstain."""

    name: str
    numerator: str
    denominator: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    least_denominator: int = 1

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` per row. Also abstains if the denominator is below ``least_denominator``."""
        ratio = try_divide(self.numerator, self.denominator)
        return (
            when(col(self.denominator) < self.least_denominator, ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(ratio.between(*self.tolerable), ABSTAIN)
            .otherwise(BAD)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.05), tolerable=(0, 0.1)),
    QualityRule(
        "words_with_letters",
        "n_letter_words",
        "n_words",
        good=(0.9, 1),
        tolerable=(0.8, 1),
    ),
    QualityRule(
        "plain_words", "n_plain_words", "n_words", good=(0.85, 1), tolerable=(0.7, 1)
    ),
    QualityRule(
        "punctuation",
        "n_punctuation",
        "word_chars",
        good=(0, 0.08),
        tolerable=(0, 0.15),
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 7), tolerable=(3, 10)
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.4)
    ),
    QualityRule(
        "digits", "n_digits", "word_chars", good=(0, 0.05), tolerable=(0, 0.25)
    ),
    QualityRule(
        "sentences",
        "n_stops",
        "n_words",
        good=(0.02, 0.25),
        tolerable=(0.005, 0.5),
        least_denominator=50,
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines",
        "n_lines",
        good=(0, 0.1),
        tolerable=(0, 0.3),
        least_denominator=4,
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.15),
        tolerable=(0, 0.35),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: the class prior and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation on the distinct vote patterns and their document counts."""
        good_votes = patterns == GOOD
        bad_votes = patterns == BAD

        def smoothed_rate(
            successes: np.ndarray, failures: np.ndarray, prior: tuple[int, int]
        ) -> np.ndarray:
            return (successes + prior[0]) / (successes + failures + sum(prior))

        posterior = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            expected_good = counts * posterior
            expected_bad = counts * (1 - posterior)
            model = cls(
                float(
                    smoothed_rate(
                        expected_good.sum(), expected_bad.sum(), PRIOR_GOOD_SHARE
                    )
                ),
                smoothed_rate(
                    expected_good @ good_votes,
                    expected_good @ bad_votes,
                    PRIOR_ACCURACY_ON_GOOD,
                ),
                smoothed_rate(
                    expected_bad @ bad_votes,
                    expected_bad @ good_votes,
                    PRIOR_ACCURACY_ON_BAD,
                ),
            )
            prior, good_weights, bad_weights = model.log_odds()
            previous = posterior
            posterior = 1 / (
                1
                + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
            )
            if np.allclose(previous, posterior, rtol=0, atol=1e-9):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the log-likelihood ratios of each rule's good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with this array of votes is good."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = lit(prior)
        for index, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += (
                when(votes[index] == GOOD, good_weight)
                .when(votes[index] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model on the ``votes`` of all rows."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(
            f"Use 1 to {MAX_RULES} rules, so that their vote patterns are sure to be few"
        )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        len(pattern_counts), n_rules
    )
    return LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def score_signals(
    signals: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``votes``, ``quality``, ``base_failed`` and ``kept`` to the output of ``with_signals``.

    ``base_failed`` flags texts that are too short or too repetitive to keep, regardless of the votes. The input
    is materialized for reuse in fitting and scoring, so drop the text column first if only the scores are needed.
    """
    votes_df = materialize(signals, "signals").withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the quality signals, rule ``votes``, ``quality`` score and ``kept`` flag to every document.

    Texts are never truncated or shuffled. On a null, empty or blank text all rules abstain and the base check
    fails. ``min_probability`` is inclusive. Duplicate rows each count towards the fit and get identical results,
    nulls in other columns are ignored, empty input gives empty output, and existing columns with the same names
    as the added ones are overwritten.
    """
    return score_signals(with_signals(documents), rules, min_probability)
