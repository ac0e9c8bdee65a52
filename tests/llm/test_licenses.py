import random
import re
from itertools import pairwise

import pytest

from shoptrail.llm.license_templates import TEMPLATES, LicenseTemplate
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.queries import document_licenses
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def bigrams(text):
    return set(pairwise(split_words(text)))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]
TEMPLATE_WORD_COUNTS = [len(split_words(template.text)) for template in TEMPLATES]


def dice(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def wording(license_id):
    return next(
        template.text for template in TEMPLATES if template.license == license_id
    )


def score_all_passages(text):
    separators = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"(?<=[.!?])\s")
    for passages in [[text], *(re.split(separator, text) for separator in separators)]:
        start = 0
        for passage in passages:
            passage_bigrams, size = bigrams(passage), len(split_words(passage))
            negated_dice, name = min(
                (-dice(passage_bigrams, template_bigrams), name)
                for name, template_bigrams in TEMPLATE_BIGRAMS
            )
            yield negated_dice, -size, name, start
            start += size


def score_all_windows(text):
    text_bigrams = list(pairwise(split_words(text)))
    for (name, template_bigrams), n_words in zip(
        TEMPLATE_BIGRAMS, TEMPLATE_WORD_COUNTS
    ):
        size = min(n_words, len(text_bigrams) + 1)
        for start in (
            []
            if template_bigrams.isdisjoint(text_bigrams)
            else range(len(text_bigrams) + 2 - size)
        ):
            yield -dice(
                set(text_bigrams[start : start + size - 1]), template_bigrams
            ), -size, name, start


def brute_force_matches(doc_id, text, min_dice=0.8):
    """Return the expected scan row by scoring every passage and window against every template."""
    text, matches, covered = text or "", [], set()
    candidates = (
        m
        for m in [*score_all_passages(text), *score_all_windows(text)]
        if -m[0] >= min_dice
    )
    for negated_dice, negated_size, name, start in sorted(candidates):
        span = set(range(start, start - negated_size))
        if 2 * len(span - covered) > len(span):
            covered |= span
            matches.append((negated_dice, name))
    if not matches:
        return doc_id, None, None, []
    return (
        doc_id,
        min(matches)[1],
        -min(matches)[0],
        sorted({name for _, name in matches}),
    )


def test_each_template_matches_its_own_license(spark):
    rows = [
        (n, f"{generate_prose(n, 16)}\n\n{t.text.upper()}\n\nmore")
        for n, t in enumerate(TEMPLATES)
    ]
    input_rows = [
        (n, t.text if "\n\n" in t.text else text)
        for (n, text), t in zip(rows, TEMPLATES)
    ]
    licenses_df = scan_licenses(documents(spark, input_rows)).select(
        "doc_id", "license", "dice"
    )
    assert_rows_equal(
        licenses_df,
        [(n, template.license, 1.0) for n, template in enumerate(TEMPLATES)],
    )


@pytest.mark.parametrize("border", ["\n\n", "\n", " "])
def test_template_embedded_in_long_text_matches_only_its_own_license(spark, border):
    texts = [
        border.join([generate_prose(n, 301), t.text, generate_prose(n, 203)])
        for n, t in enumerate(TEMPLATES)
    ]
    licenses_df = scan_licenses(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        licenses_df, [(n, t.license, 1.0, [t.license]) for n, t in enumerate(TEMPLATES)]
    )


def test_distinguishes_adjacent_licenses_in_long_text(spark):
    bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    # License text, deliberately edited for the test.
    edited = wording(bsd2).replace("HOLDERS AND", "OWNERS, all rights reserved, OR")
    parts = [[wording(bsd3)] * 40, [wording(bsd3), edited, wording("MPL-2.0")]]
    rows = [
        (n, " ".join([generate_prose(n, 301), *part, generate_prose(n, 203)]))
        for n, part in enumerate(parts)
    ]
    expected = [
        (0, [bsd3]),
        (1, [bsd2, bsd3, "LicenseRef-All-Rights-Reserved", "MPL-2.0"]),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses"), expected
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        # License text, deliberately corrupted for the test.
        words = [
            w for w in rng.choice(TEMPLATES).text.split(" ") if rng.random() > 0.06
        ]
        words += generate_prose(doc_id, rng.randrange(6)).split()
        rows.append((doc_id, rng.choice(["", "Title\n", "First. "]) + " ".join(words)))
    licenses_df = scan_licenses(documents(spark, rows), min_dice=min_dice)
    assert_rows_equal(
        licenses_df, [brute_force_matches(*row, min_dice) for row in rows]
    )


def test_sample_corpus_licenses_match_brute_force(spark, sample_data, sample_rows):
    expected = [brute_force_matches(*row) for row in sample_rows]
    assert len({row[1] for row in expected}) > 3
    assert_rows_equal(document_licenses(spark, sample_data), expected)


def test_handles_edge_case_rows_ties_and_notice_at_end_of_long_text(spark):
    templates = [
        LicenseTemplate("B", "free to use"),
        LicenseTemplate("A", "Free to use!"),
        LicenseTemplate("C", "one"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT}\n# free to USE")])
    )
    expected = [
        *((doc_id, None, None, []) for doc_id, _ in EDGE_CASE_ROWS),
        (9, "A", 1.0, ["A"]),
    ]
    assert_rows_equal(scan_licenses(docs_df, templates), expected)
    assert scan_licenses(docs_df, []).filter("license IS NOT NULL").isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_data):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange|Join", plan)
