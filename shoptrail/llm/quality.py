"""Quality filtering with weak supervision: rules vote or abstain, and a label model weights them.

Requiring every rule to pass would drop good documents that fail just one. Instead, each rule's
accuracy is estimated from the corpus, and a document is kept if its posterior probability of being
good, given all votes, is high enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, get, lit, when

from shoptrail.llm.batches import map_texts
from shoptrail.llm.corpus import row_key, exclude_rows
from shoptrail.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from shoptrail.llm.text_signals import SIGNALS, text_signals
from shoptrail.sources.scratch import materialize

# Hard limits on word count and the share of words in repeated passages, applied regardless of votes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The model is fitted on at most 3 ** MAX_RULES vote patterns, regardless of corpus size.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that votes on ``measure``, a SQL expression over the signals.

    It abstains when the measure is null or lies between the two thresholds.
    """

    name: str
    measure: str
    good_from: float
    bad_from: float

    def vote(self) -> Column:
        sign = 1 if self.bad_from > self.good_from else -1
        signed_measure = sign * expr(self.measure)
        return (
            when(signed_measure >= sign * self.bad_from, BAD)
            .when(signed_measure <= sign * self.good_from, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good_from=0.02, bad_from=0.1
    ),
    QualityRule(
        "sign_runs", "try_divide(n_sign_runs, n_words)", good_from=0.02, bad_from=0.15
    ),
    QualityRule(
        "letters", "try_divide(n_letter_words, n_words)", good_from=0.9, bad_from=0.75
    ),
    QualityRule(
        "function_words",
        "try_divide(n_short_words, n_words)",
        good_from=0.15,
        bad_from=0.1,
    ),
    QualityRule(
        "word_length",
        "abs(try_divide(word_chars, n_words) - 5)",
        good_from=1.2,
        bad_from=2.2,
    ),
    QualityRule(
        "punctuation",
        "try_divide(n_clause_ends, n_words)",
        good_from=0.07,
        bad_from=0.03,
    ),
    QualityRule(
        "capitals", "try_divide(n_capital_words, n_words)", good_from=0.1, bad_from=0.4
    ),
    QualityRule(
        "exclamations",
        "try_divide(n_exclamations, n_words)",
        good_from=0.03,
        bad_from=0.2,
    ),
    QualityRule(
        "stutter", "try_divide(n_stutters, n_words)", good_from=0.05, bad_from=0.2
    ),
    QualityRule(
        "vocabulary",
        "try_divide(n_distinct_words, sqrt(n_words))",
        good_from=4,
        bad_from=3.2,
    ),
    QualityRule(
        "repeated_passages",
        "try_divide(n_repeat_words, n_words)",
        good_from=0.1,
        bad_from=0.3,
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines - 1)",
        good_from=0.1,
        bad_from=0.5,
    ),
)


@dataclass(frozen=True)
class QualityAssessment:
    """The fitted label model and its verdict for each input row."""

    model: LabelModel
    verdicts: DataFrame


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> QualityAssessment:
    """Apply the rules, fit a label model on their votes, and classify each document.

    The verdicts contain ``doc_id``, the ``SIGNALS``, ``base_failed`` (too short or too repetitive),
    ``quality`` (the probability of being good), ``kept``, ``objections`` (the rules that voted
    ``BAD``) and ``row_key``.

    A null or empty text has no words and fails. Duplicate rows and rows with null ids each get a
    verdict and contribute to the fit. The ``min_probability`` threshold is inclusive. Empty input
    produces no verdicts and a model with its initial parameters.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules.")
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    signals = materialize(
        map_texts(documents, text_signals, schema, [row_key()]), "text-signals"
    )
    votes = [rule.vote() for rule in rules]
    pattern_counts = sorted(signals.groupBy(*votes).count().collect())
    pattern_matrix = np.array(pattern_counts, np.int64).reshape(-1, len(rules) + 1)
    model = fit_label_model(pattern_matrix[:, :-1], pattern_matrix[:, -1])

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    failed_rules = (
        when(vote == BAD, rule.name) for rule, vote in zip(rules, votes, strict=True)
    )
    verdicts = signals.select(
        "row_key.doc_id",
        *SIGNALS,
        ((n_words < MIN_WORDS) | too_repetitive).alias("base_failed"),
        _posterior(model, votes).alias("quality"),
        array_compact(array(*failed_rules)).alias("objections"),
        "row_key",
    )
    passes_filter = ~col("base_failed") & (col("quality") >= min_probability)
    return QualityAssessment(model, verdicts.withColumn("kept", passes_filter))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    verdicts = assess_quality(documents, rules, min_probability).verdicts
    return exclude_rows(documents, verdicts.filter(~col("kept")))


def _posterior(model: LabelModel, votes: Sequence[Column]) -> Column:
    votes_with_weights = zip(
        votes, model.evidence(GOOD).tolist(), model.evidence(BAD).tolist(), strict=True
    )
    evidence = (
        get(lit([bad, 0.0, good]), vote - BAD) for vote, good, bad in votes_with_weights
    )
    return 1 / (1 + exp(-sum(evidence, lit(model.prior_log_odds))))
