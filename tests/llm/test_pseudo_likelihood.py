import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm.pseudo_likelihood import fit_masked_model, score_documents
from shoptrail.llm.queries import pseudo_likelihood_scores
from shoptrail.llm.window_network import PADDING_ID, NetworkShape, WindowNetwork
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_words,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

SMALL_SHAPE = NetworkShape(window=2, inputs=12, embedding=3, hidden=4, classes=5)


def test_context_is_bidirectional_and_excludes_target_word_and_other_texts():
    contexts = SMALL_SHAPE.contexts(np.array([5, 6, 7, 8]), text=np.array([0, 0, 0, 1]))
    assert contexts.tolist() == [[0, 0, 6, 7], [0, 5, 7, 0], [5, 6, 0, 0], [0, 0, 0, 0]]


def test_gradient_matches_finite_differences_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(
        0, 0.5, len(WindowNetwork.untrained(SMALL_SHAPE, np.ones(5), 0).weights)
    )
    contexts = rng.integers(0, 12, (9, 4))
    classes = rng.integers(0, 5, 9)

    def loss(perturbed_weights):
        return (
            -WindowNetwork(SMALL_SHAPE, perturbed_weights)
            .log_probabilities(contexts, classes)
            .mean()
        )

    numerical_gradient = [
        (loss(weights + s) - loss(weights - s)) / 0.02
        for s in 0.01 * np.eye(len(weights))
    ]
    network = WindowNetwork(SMALL_SHAPE, weights)
    assert network.gradient(contexts, classes) == pytest.approx(
        numerical_gradient, abs=1e-4
    )
    class_log_probs = network.log_probabilities(contexts[[0] * 5], np.arange(5))
    assert np.exp(class_log_probs).sum() == pytest.approx(1)


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark):
    rng = random.Random(0)

    def generate_random_walk():
        """Generate synthetic words by stepping one or two positions through a cyclic vocabulary."""
        return [
            f"w{position % 40}" for position in np.cumsum(rng.choices([1, 2], k=400))
        ]

    corpus_df = documents(
        spark, [(doc_id, " ".join(generate_random_walk())) for doc_id in range(600)]
    )
    model = fit_masked_model(corpus_df.repartition(3))
    held_out = [generate_random_walk() for _ in range(10)]
    texts = held_out + [rng.sample(words, len(words)) for words in held_out]
    scores_df = score_documents(
        documents(spark, list(enumerate(map(" ".join, texts)))), model
    )
    perplexities = [
        row.pseudo_perplexity for row in scores_df.orderBy("doc_id").collect()
    ]
    # A model using context from only one side could not reach a perplexity below 2.
    assert max(perplexities[:10]) < 1.9
    assert min(perplexities[10:]) > 40


def test_scores_match_per_word_reference_with_exact_rare_word_counts(spark):
    def split_words(text):
        return [
            word.strip(".,;:?\"'()") for word in ascii_words((text or "").casefold())
        ]

    corpus = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(doc_id % 7)) for doc_id in range(10, 30)),
    ]
    rows = [*corpus, (99, "never seen in the corpus")]
    model = fit_masked_model(
        documents(spark, corpus), SMALL_SHAPE, max_frequent_words=2000
    )
    vocabulary = model.vocabulary
    counts = Counter(w for _, text in corpus for w in split_words(text))
    index_by_hash = {
        int(word_hash): n
        for n, word_hash in enumerate(vocabulary.hashes.view(np.uint64))
    }
    assert 0 < len(index_by_hash) < len(counts) == model.word_counts.count()

    def get_vocab_index(word):
        return index_by_hash.get(xxh64_intdigest(word.encode()), -1)

    class_totals = Counter({SMALL_SHAPE.classes - 1: 1})
    for word, count in counts.items():
        class_totals[vocabulary.classes[get_vocab_index(word)]] += count
    expected = []
    for doc_id, text in rows:
        words, log_likelihood = split_words(text), 0.0
        inputs = [
            PADDING_ID,
            PADDING_ID,
            *(vocabulary.inputs[get_vocab_index(word)] for word in words),
            PADDING_ID,
            PADDING_ID,
        ]
        for i, word in enumerate(words):
            context = inputs[i : i + 2] + inputs[i + 3 : i + 5]
            word_class = vocabulary.classes[get_vocab_index(word)]
            log_likelihood += model.network.log_probabilities(
                np.array([context]), np.array([word_class])
            ).item()
            log_likelihood += math.log(max(counts[word], 1) / class_totals[word_class])
        perplexity = math.exp(-log_likelihood / len(words)) if words else None
        expected.append((doc_id, len(words), log_likelihood, perplexity))
    scores_df = score_documents(with_clashing_columns(documents(spark, rows)), model)
    assert_rows_equal(scores_df, expected, tolerance=1e-5)


def test_sample_corpus_garbled_texts_have_higher_perplexity_than_prose(
    spark, sample_data, sample_rows
):
    scores_pdf = (
        pseudo_likelihood_scores(spark, sample_data).toPandas().set_index("doc_id")
    )
    good_ids = (
        pd.read_parquet(f"{sample_data}/labels.parquet").query("quality == 1").doc_id
    )
    garbled_ids = [doc_id for doc_id, text in sample_rows if text.count("###") > 5]
    assert scores_pdf.pseudo_perplexity[
        garbled_ids
    ].min() > scores_pdf.pseudo_perplexity[good_ids].quantile(0.9)
