"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of these conditional log-probabilities. The prediction has two factors:

    P(word | context) = P(class | context) * count(word) / count(class)

The first comes from a ``WindowNetwork``. The second is exact for every word in the corpus, so no
unknown-word token is needed. Frequent words are binned into classes of equal total count and
shipped in the task closure. Rare words form the last class, and their counts are joined in.

Words are split on whitespace, lowercased and stripped of surrounding prose punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shoptrail.llm.batches import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    segment_sums,
)
from shoptrail.llm.corpus import text_or_empty
from shoptrail.llm.window_network import (
    PADDING_ID,
    NetworkShape,
    Trainer,
    WindowNetwork,
)
from shoptrail.sources.scratch import WorkingTable, materialize

DEFAULT_SHAPE = NetworkShape()

_PROSE_PUNCTUATION = ".,;:?\"'()"


class Vocabulary:
    """Frequent words sorted by hash, plus a final entry shared by all rare words."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, total: int, shape: NetworkShape
    ):
        hash_order = np.argsort(hashes)
        self.hashes = hashes[hash_order]
        counts = counts[hash_order]
        frequency_order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(frequency_order)
        # Reserve one extra occurrence for words not seen in the corpus.
        rare_total = total - int(counts.sum()) + 1
        class_by_rank = (
            lengths_to_offsets(counts[frequency_order])[:-1]
            * (shape.classes - 1)
            // max(counts.sum(), 1)
        )
        self.classes = np.append(class_by_rank[ranks], shape.classes - 1).astype(
            np.int32
        )
        self.class_counts = np.bincount(
            self.classes, np.append(counts, rare_total), shape.classes
        )
        # The last entry is the within-class log-probability of a rare word that occurs once.
        self.log_shares = np.log(np.append(counts, 1) / self.class_counts[self.classes])
        # The most frequent words get their own input ids. The rest fall back to their class's id.
        word_input_ids = np.append(PADDING_ID + 1 + shape.classes + ranks, shape.inputs)
        self.inputs = np.where(
            word_input_ids < shape.inputs, word_input_ids, PADDING_ID + 1 + self.classes
        ).astype(np.int32)

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.hashes.searchsorted(hashes)
        return np.where(
            np.append(self.hashes, 0)[indices] == hashes, indices, len(self.hashes)
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted model. ``word_counts`` has the ``count`` of each hashed ``word`` in its corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    word_counts: DataFrame


def fit_masked_model(
    documents: DataFrame,
    shape: NetworkShape = DEFAULT_SHAPE,
    folds: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.05,
    max_frequent_words: int = 2**20,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Count the words in ``documents`` and train the network on all of them in each epoch.

    Documents are split into ``folds`` by a hash of ``doc_id``. For each fold, every task trains its
    own replica of the network and the replicas are averaged, so the weights depend slightly on the
    partitioning. A word is frequent if it accounts for at least ``1 / max_frequent_words`` of all
    occurrences, which caps the number of frequent words at ``max_frequent_words``.

    Null and empty texts are ignored, and duplicate rows are counted each time. If there are no
    words, the model stays untrained.
    """
    texts = documents.select(text_or_empty())
    partial_counts = map_batches(texts, _count_words, "word bigint, count bigint")
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts_table = WorkingTable(word_counts, "word-counts", total=F.sum("count"))
    total = counts_table.figures["total"] or 0
    frequent_words = counts_table.rows.filter(
        col("count") >= total / max_frequent_words
    ).toArrow()
    vocabulary = Vocabulary(
        *(column.to_numpy() for column in frequent_words.columns), total, shape
    )

    network = WindowNetwork.untrained(shape, vocabulary.class_counts, seed)
    for step in range(epochs * folds):
        fold = documents.filter(pmod(xxhash64("doc_id"), lit(folds)) == step % folds)
        network = _train_and_average(
            fold, network, vocabulary, learning_rate, seed + step
        )
    return MaskedLanguageModel(vocabulary, network, counts_table.rows)


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    Words not seen in training are treated as having occurred once. A null or empty text has a
    log-likelihood of 0 and a null perplexity. Texts are never truncated. Duplicate rows and rows
    with null ids are preserved, and empty input produces empty output.
    """
    vocabulary = model.vocabulary
    network = model.network

    def score_batch(texts: pa.Array) -> Columns:
        hashes, word_ids, offsets = _tokenize_and_hash(texts)
        vocab_indices = vocabulary.entries(hashes)[word_ids]
        examples = _build_examples(vocab_indices, offsets, vocabulary, network.shape)
        class_log_probs = network.log_probabilities(*examples)
        partial_scores = segment_sums(
            class_log_probs + vocabulary.log_shares[vocab_indices], offsets
        )
        is_rare = vocab_indices == len(vocabulary.hashes)
        rare_offsets = lengths_to_offsets(segment_sums(is_rare, offsets))
        rare_words = pa.LargeListArray.from_arrays(
            rare_offsets, hashes[word_ids[is_rare]]
        )
        return np.diff(offsets), partial_scores, rare_words

    scored = map_texts(
        documents,
        score_batch,
        "n_tokens bigint, known double, rare_words array<bigint>",
    )
    # Materialize so the generated ids are a stable, unique join key regardless of doc_id.
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "word-scores"
    )
    # Rare words were scored with a count of 1, so correct them. By definition none is a hot key.
    rare_word_corrections = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(model.word_counts.filter(col("count") > 1).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(F.sum(log("count")).alias("log_counts"))
    )
    log_likelihood = col("known") + coalesce("log_counts", lit(0.0))
    return scored.join(rare_word_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and the per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts))
    encoded = pc.ascii_trim(words, _PROSE_PUNCTUATION).dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes.view(np.int64), encoded.indices.to_numpy(), offsets


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        hashes, word_ids, _ = _tokenize_and_hash(batch["text"])
        yield hashes, np.bincount(word_ids)


def _build_examples(
    vocab_indices: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
    shape: NetworkShape,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context window and target class for each word."""
    contexts = shape.contexts(
        vocabulary.inputs[vocab_indices], offsets_to_segment_ids(offsets)
    )
    return contexts, vocabulary.classes[vocab_indices]


def _train_and_average(
    documents: DataFrame,
    network: WindowNetwork,
    vocabulary: Vocabulary,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    """Train one replica per task and collect only their average, weighted by word count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        trainer = Trainer(network, learning_rate, seed)
        for batch in slice_batches(batches):
            hashes, word_ids, offsets = _tokenize_and_hash(batch["text"])
            vocab_indices = vocabulary.entries(hashes)[word_ids]
            trainer.learn(
                *_build_examples(vocab_indices, offsets, vocabulary, network.shape)
            )
        if trainer.n_words:
            weights = trainer.network.weights
            yield np.arange(len(weights)), weights, np.full(
                len(weights), trainer.n_words
            )

    texts = documents.select(text_or_empty())
    replica_weights = map_batches(
        texts, train_partition, "place int, weight double, n_words bigint"
    )
    weighted_mean = F.sum(col("weight") * col("n_words")) / F.sum("n_words")
    indices, means = (
        replica_weights.groupBy("place").agg(weighted_mean).toArrow().columns
    )
    weights = network.weights.copy()
    weights[indices.to_numpy()] = means.to_numpy()
    return WindowNetwork(network.shape, weights)
