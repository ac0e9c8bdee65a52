from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from shoptrail.llm.quality import RULES, QualityRule, assess_quality, drop_low_quality
from shoptrail.llm.queries import quality_verdicts
from shoptrail.llm.text_signals import SIGNALS, text_signals
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_words,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_signals(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_base(rows):
    signals = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    return [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in signals]


FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "b", "\n", "\r", "\x0b", "\x1c", "\xa0", "é#", "😀>"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4))
def test_signals_match_reference_and_respect_text_boundaries(texts):
    actual = np.column_stack(text_signals(pa.array(texts))[:5]).tolist()
    assert actual == [list(reference_signals(text)) for text in texts]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.6, 0.8])
    accuracy_on_bad = np.array([0.7, 0.9, 0.8, 0.4, 0.95])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_sample_corpus_verdicts_match_held_out_labels(spark, sample_data, sample_rows):
    verdicts_df = quality_verdicts(spark, sample_data)
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:7]), expected_base(sample_rows)
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    labeled_rows = (
        verdicts_df.filter("NOT base_failed")
        .drop("quality")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [
            row.kept == quality for row in labeled_rows if row.quality == quality
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_single_negative_vote_is_outvoted_and_random_rule_is_ignored(spark):
    clean_rows = [(n, generate_prose(n, 80 + n % 2)) for n in range(300)]
    exclamation_rows = [
        (300 + n, generate_prose(n).replace(" the ", "!! ").replace(" ", "! ", 20))
        for n in range(9)
    ]
    garbled_rows = [
        (400 + n, generate_prose(n).replace(" ", "### ")) for n in range(40)
    ]
    random_rule = QualityRule("coin", "n_words % 2", good_from=0, bad_from=1)
    assessment = assess_quality(
        documents(spark, clean_rows + exclamation_rows + garbled_rows),
        [*RULES[:-1], random_rule],
    )
    verdicts = assessment.verdicts.collect()
    assert {row.doc_id for row in verdicts if row.kept} == set(range(309))
    assert all(
        "exclamations" in row.objections for row in verdicts if 300 <= row.doc_id < 400
    )
    assert assessment.model.accuracy_on_good[-1] == pytest.approx(0.5, abs=0.05)


def test_base_filter_threshold_boundaries(spark):
    repeated = f"{generate_prose('r', 15)} {generate_prose('r', 15)} "
    texts = [
        generate_prose(0, 19),
        generate_prose(0, 20),
        repeated + generate_prose(1, 70),
        repeated + generate_prose(1, 69),
    ]
    verdicts_df = assess_quality(documents(spark, list(enumerate(texts)))).verdicts
    expected = [(0, True), (1, False), (2, False), (3, True)]
    assert_rows_equal(verdicts_df.select("doc_id", "base_failed"), expected)


def test_assesses_and_filters_each_edge_case_row(spark, at_any_size):
    good_rows = [
        (5, generate_prose(1)),
        (8, generate_prose(2)),
        (8, generate_prose(2)),
        (None, generate_prose(3)),
    ]
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + good_rows))
    verdicts_df = assess_quality(docs_df).verdicts.select(
        "doc_id", *SIGNALS[:5], "base_failed"
    )
    assert_rows_equal(verdicts_df, expected_base(EDGE_CASE_ROWS + good_rows))
    filtered_df = drop_low_quality(docs_df)
    assert_rows_equal(filtered_df.select("doc_id", "text"), good_rows)
    assert_clashing_columns_preserved(filtered_df)
