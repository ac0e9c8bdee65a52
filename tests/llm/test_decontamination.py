import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm.decontamination import drop_contaminated, find_contamination
from shoptrail.llm.queries import benchmark_leaks
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def count_shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def fingerprint(words):
    hashes = np.array([xxh64_intdigest(word.encode(), 42) for word in words], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_matches(rows, items, min_similarity, radius):
    """Yield the best match per document and benchmark item by comparing every window."""
    item_frequency = Counter(
        s for w in {tuple(split_words(t)) for _, t in items} for s in count_shingles(w)
    )

    def total_weight(shingles):
        return sum(
            n / (1 + math.log(item_frequency.get(s, 1))) for s, n in shingles.items()
        )

    for doc_id, text in rows:
        words = split_words(text)
        for item_id, item_text in items:
            item_words, matches = split_words(item_text), []
            for start in range(max(len(words) - len(item_words), 0) + 1):
                window = words[start : start + len(item_words)]
                window_shingles = count_shingles(window)
                item_shingles = count_shingles(item_words)
                similarity = round(
                    total_weight(window_shingles & item_shingles)
                    / total_weight(window_shingles | item_shingles),
                    9,
                )
                if similarity >= min_similarity:
                    distance = (
                        fingerprint(window) ^ fingerprint(item_words)
                    ).bit_count()
                    matches += [(-similarity, start, distance)] * (distance <= radius)
            if matches:
                negated_similarity, start, distance = min(matches)
                yield doc_id, item_id, start, len(
                    item_words
                ), distance, -negated_similarity


@pytest.mark.parametrize("min_similarity, radius", [(0.8, 15), (0.5, 7), (0.3, 17)])
def test_finds_all_matches_within_hamming_radius(spark, min_similarity, radius):
    rng = random.Random(radius)
    instruction = generate_prose("instruction", 9)
    items = [
        (n, f"{instruction * (n % 2)} {generate_prose(f'item {n}', 12 + 9 * n)}")
        for n in range(8)
    ]
    items += [(8, items[3][1].upper()), (9, "la " * 12)]
    rows = [(0, instruction), (1, "la " * 30)]
    for doc_id in range(2, 120):
        # A benchmark item, deliberately truncated and edited for the test.
        words = rng.choice(items)[1].split()[rng.randrange(4) :]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        padding = [
            generate_prose(f"{doc_id} {side}", rng.choice([0, 2, 15]))
            for side in range(2)
        ]
        rows.append((doc_id, f"{padding[0]} {' '.join(words)}\n{padding[1]}"))
    expected = list(brute_force_matches(rows, items, min_similarity, radius))
    assert 20 < len({row[0] for row in expected}) < len(rows)
    options = {"min_similarity": min_similarity, "radius": radius}
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    assert_rows_equal(matches_df.drop("row_key"), expected)


def test_detects_item_without_its_shared_instruction(spark):
    instruction = generate_prose("instruction", 12)
    questions = [generate_prose(n, 40) for n in range(1_000)]
    items = [(n, f"{instruction} {question}") for n, question in enumerate(questions)]
    rows = list(enumerate(questions[:5]))
    expected = list(brute_force_matches(rows, items, 0.8, 15))
    assert expected
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(matches_df.drop("row_key"), expected)


def test_sample_corpus_leaks_match_substring_search(spark, sample_data, sample_rows):
    items = pq.read_table(f"{sample_data}/benchmark.parquet").to_pylist()
    normalized_items = [
        (item["item_id"], f" {' '.join(split_words(item['text']))} ") for item in items
    ]
    texts = [
        (doc_id, f" {' '.join(split_words(text))} ") for doc_id, text in sample_rows
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in normalized_items
        if item in text
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, sample_data).select("doc_id", "item_id"), expected
    )


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark, at_any_size):
    item = generate_prose("item", 20)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "The same row")]
    )
    contaminated_rows = [
        (5, item),
        (5, item),
        (None, item.upper()),
        (9, f"{LONG_TEXT} {item}"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    matches_df = find_contamination(docs_df, with_clashing_columns(benchmark_df))
    match_offsets = [(5, 0), (None, 0), (9, 60_000)]
    expected = [
        (doc_id, item_id, offset)
        for doc_id, offset in match_offsets
        for item_id in (1, None)
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "first_word"), expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_clashing_columns_preserved(decontaminated_df)


def test_detects_item_line_unless_short_or_shared_instruction(spark):
    instruction = generate_prose("instruction", 10)
    question = generate_prose("question", 8)
    answer = generate_prose("a", 7)
    items = [(0, f"{instruction}\n{question}\n{answer}")]
    items += [
        (item_id, f"{instruction}\n{generate_prose(item_id, 9)}") for item_id in (1, 2)
    ]
    texts = [instruction, answer, f"So {question} Well?", f"So {items[0][1]}"]
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "n_words"), [(2, 0, 8), (3, 0, 25)]
    )
