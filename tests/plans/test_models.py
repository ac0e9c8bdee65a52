"""Model tests against reference implementations and held-out events."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from shoptrail.plans.models.demand import (
    compute_demand_forecast,
    forecast_category_demand,
)
from shoptrail.plans.models.paths import category_removal_effects, product_pagerank
from shoptrail.plans.models.propensity import purchase_propensity
from shoptrail.plans.models.recommendations import (
    GLOBAL_PRIOR_WEIGHT,
    recommend_products,
    recommendations,
)
from shoptrail.plans.models.segments import visitor_segments
from shoptrail.plans.models.similarity import SHRINKAGE, similar_products
from shoptrail.schemas import PURCHASE, VIEW
from tests.shop import (
    archive,
    at,
    event,
    create_events_df,
    to_archive_rows,
    generate_edge_case_tables,
    write_tables,
)
from tests.solutions import solve_absorption_probabilities, solve_pagerank
from tests.support import ask, assert_rows_equal, normalize_rows

CUTOFF = datetime(2025, 2, 17)
HALF_HOUR = timedelta(minutes=30)


def load_visitor_histories(data, *required_columns):
    """Return each visitor's successful events, ordered by time, kind (views first) and ID."""
    columns = [
        "user_id",
        "timestamp",
        "kind",
        "event_id",
        "product_id",
        "product_category",
    ]
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("user_id", "timestamp", *required_columns)
    )
    query = f"SELECT {', '.join(columns)} FROM archive WHERE response_code = 200 AND {not_null_filter}"
    events = defaultdict(list)
    for row in sorted(
        ask(data, query), key=lambda row: (row[1], row[2] != "view", row[3])
    ):
        events[row[0]].append(dict(zip(columns, row, strict=True)))
    return events


def session_product_sets(data):
    """Yield (visitor, product IDs in view order) for each session."""
    for visitor, events in load_visitor_histories(data, "product_id").items():
        sessions, previous_time = [], datetime.min
        for view in (e for e in events if e["kind"] == "view"):
            if view["timestamp"] - previous_time >= HALF_HOUR:
                sessions.append([])
            sessions[-1].append(view["product_id"])
            previous_time = view["timestamp"]
        yield from ((visitor, session) for session in sessions)


def write_edge_case_tables_until(folder, end_time):
    tables = generate_edge_case_tables()
    for name in ("view_events", "purchase_events"):
        tables[name] = [
            row
            for row in tables[name]
            if row["timestamp"] and row["timestamp"] < end_time
        ]
    return write_tables(folder, **tables)


def test_pagerank_matches_stationary_distribution_of_product_transitions(spark, data):
    paths = [path for _, path in session_product_sets(data)]
    transition_counts = Counter(
        (a, b) for path in paths for a, b in pairwise(path) if a != b
    )
    expected = solve_pagerank(
        list({product for path in paths for product in path}), transition_counts
    )
    assert_rows_equal(product_pagerank(spark, data), expected.items(), tolerance=1e-7)


def test_removal_effects_match_brute_force_category_removal(spark, data):
    transition_counts = Counter()
    outgoing_counts = Counter()
    for events in load_visitor_histories(data).values():
        valid_events = (
            e
            for e in events
            if e["kind"] != "view" or e["product_category"] is not None
        )
        states = [
            None,
            *(
                e["product_category"] if e["kind"] == "view" else None
                for e in valid_events
            ),
        ]
        transition_counts.update(
            pair for pair in pairwise(states) if pair != (None, None)
        )
        outgoing_counts.update(state for state in states if state is not None)
    outgoing_counts[None] = sum(
        count for (source, _), count in transition_counts.items() if source is None
    )
    chain = {
        pair: count / outgoing_counts[pair[0]]
        for pair, count in transition_counts.items()
    }
    baseline_probs = solve_absorption_probabilities(chain)
    expected = []
    for category in outgoing_counts.keys() - {None}:
        removal_probs = solve_absorption_probabilities(
            {pair: p for pair, p in chain.items() if pair[0] != category}
        )
        expected.append(
            (
                category,
                baseline_probs[category],
                1 - removal_probs[None] / baseline_probs[None],
            )
        )
    assert_rows_equal(category_removal_effects(spark, data), expected, tolerance=1e-8)


def test_removal_effect_is_null_without_purchases(spark, tmp_path):
    data = write_tables(tmp_path, view_events=to_archive_rows([event(VIEW)]))
    assert_rows_equal(category_removal_effects(spark, data), [("coats", 0.0, None)])


def test_similar_products_match_brute_force_coview_counts(spark, data):
    viewers = defaultdict(set)
    coviewers = defaultdict(lambda: defaultdict(set))
    for visitor, path in session_product_sets(data):
        for position, product in enumerate(path):
            viewers[product].add(visitor)
            for neighbor in set(path[max(0, position - 2) : position + 3]) - {product}:
                coviewers[product][neighbor].add(visitor)
    expected = []
    for a, neighbors in coviewers.items():
        norms = {
            b: math.sqrt(len(viewers[a])) * math.sqrt(len(viewers[b]))
            for b in neighbors
        }
        scored = [
            (b, len(v) / (norms[b] + SHRINKAGE), len(v)) for b, v in neighbors.items()
        ]
        top_neighbors = sorted(scored, key=lambda row: (-row[1], row[0]))[:10]
        expected += [(a, rank, *row) for rank, row in enumerate(top_neighbors, 1)]
    assert_rows_equal(similar_products(spark, data), expected)


class TestPropensity:
    @staticmethod
    def labels(data):
        for events in load_visitor_histories(data, "product_id").values():
            purchases = [e for e in events if e["kind"] == "purchase"]
            for view in (
                e for e in events if e["kind"] == "view" and e["timestamp"] >= CUTOFF
            ):
                product_purchases = (
                    p for p in purchases if p["product_id"] == view["product_id"]
                )
                delays = (
                    purchase["timestamp"] - view["timestamp"]
                    for purchase in product_purchases
                )
                yield view["event_id"], int(
                    any(timedelta(0) <= delay <= HALF_HOUR for delay in delays)
                )

    def test_holdout_scores_meet_auc_and_calibration_thresholds(
        self, spark, sample_data
    ):
        scored_df = purchase_propensity(spark, sample_data)
        assert_rows_equal(scored_df.drop("score"), self.labels(sample_data))
        scored_pdf = scored_df.toPandas()
        is_positive = scored_pdf["label"] == 1
        mean_negatives_outranked = (
            scored_pdf["score"].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
        )
        assert mean_negatives_outranked / (~is_positive).sum() >= 0.6
        assert scored_pdf["score"].mean() == pytest.approx(is_positive.mean(), abs=0.04)

    def test_scores_edge_case_views_without_data_leakage(
        self, spark, as_if_huge, odd_data, tmp_path
    ):
        scored_df = purchase_propensity(spark, odd_data)
        assert_rows_equal(scored_df.drop("score"), self.labels(odd_data))
        scores = dict(normalize_rows(scored_df.drop("label")))
        assert all(0 <= score <= 1 for score in scores.values())
        earlier_rows = normalize_rows(
            purchase_propensity(
                spark, write_edge_case_tables_until(tmp_path, at(days=-7))
            )
        )
        assert 0 < len(earlier_rows) < len(scores)
        assert all(
            score == pytest.approx(scores[event_id])
            for event_id, _, score in earlier_rows
        )

    def test_returns_default_score_without_training_data(self, spark, tmp_path):
        data = write_tables(tmp_path, view_events=to_archive_rows([event(VIEW)]))
        assert_rows_equal(purchase_propensity(spark, data), [(1, 0, 0.5)])


class TestRecommendations:
    @staticmethod
    def products_by_visitor(data):
        train = defaultdict(set)
        holdout = defaultdict(set)
        for visitor, events in load_visitor_histories(data, "product_id").items():
            for e in events:
                (train if e["timestamp"] < CUTOFF else holdout)[visitor].add(
                    e["product_id"]
                )
        return train, holdout

    def test_recommends_up_to_ten_unseen_products_per_visitor(self, spark, data):
        train, _ = self.products_by_visitor(data)
        products = set().union(*train.values())
        recs_by_visitor = defaultdict(list)
        for row in recommend_products(spark, data).orderBy("rank").collect():
            recs_by_visitor[row.user_id].append(row)
        assert recs_by_visitor.keys() <= train.keys()
        for visitor, seen in train.items():
            rows, expected_count = recs_by_visitor[visitor], min(
                10, len(products) - len(seen)
            )
            assert [row.rank for row in rows] == list(range(1, expected_count + 1))
            assert (
                len(({row.product_id for row in rows} & products) - seen)
                == expected_count
            )
            assert all(math.inf > a.score >= b.score for a, b in pairwise(rows))

    def test_matches_brute_force_catalog_scoring(self, spark, at_any_size):
        rng = random.Random(17)
        categories = ["coats"] * 9 + ["bags"] * 3 + ["", None]
        category_by_product = {
            f"p{number}": rng.choice(categories) for number in range(80)
        }
        history_sizes = [*range(1, 30), 300, 3_000]
        train = {
            str(k): set(rng.choices(list(category_by_product), range(80, 0, -1), k=k))
            for k in history_sizes
        }
        popularity = Counter(product for seen in train.values() for product in seen)
        category_popularity = Counter(
            category_by_product[product] for product in popularity.elements()
        )
        expected = []
        for visitor, seen in train.items():
            category_affinity = Counter(
                category_by_product[product] for product in seen
            )
            scores = {
                p: category_affinity[category_by_product[p]]
                * (n / category_popularity[category_by_product[p]])
                + GLOBAL_PRIOR_WEIGHT * n / popularity.total()
                for p, n in popularity.items()
            }
            top_products = sorted(scores.keys() - seen, key=lambda p: (-scores[p], p))[
                :10
            ]
            expected += [
                (visitor, rank, p, scores[p]) for rank, p in enumerate(top_products, 1)
            ]
        views = [
            event(
                VIEW,
                user_id=visitor,
                product_id=product,
                product_category=category_by_product[product],
            )
            for visitor, seen in train.items()
            for product in seen
        ]
        assert_rows_equal(recommendations(create_events_df(spark, views)), expected)

    def test_approaches_popularity_baseline_with_more_long_tail_hits(
        self, spark, sample_data
    ):
        train, holdout = self.products_by_visitor(sample_data)
        popularity = Counter(
            product for products in train.values() for product in products
        )
        ranking = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline_hits = [
            product
            for visitor, seen in train.items()
            for product in [p for p in ranking[: len(seen) + 10] if p not in seen][:10]
            if product in holdout[visitor]
        ]
        recs = recommend_products(spark, sample_data).collect()
        hits = [
            row.product_id for row in recs if row.product_id in holdout[row.user_id]
        ]
        assert len(hits) >= 0.75 * len(baseline_hits)
        tail_hits, baseline_tail_hits = (
            sum(p not in ranking[:10] for p in ids) for ids in (hits, baseline_hits)
        )
        assert tail_hits >= 2 * baseline_tail_hits


class TestSegments:
    def test_features_match_sql_and_identical_visitors_share_a_segment(
        self, spark, data
    ):
        rows = normalize_rows(visitor_segments(spark, data))
        query = """
            SELECT user_id, count(*) FILTER (kind = 'view') AS views, count(*) - views,
                   count(DISTINCT product_category) FILTER (kind = 'view'),
                   count(DISTINCT timestamp::DATE) FILTER (kind = 'view')
            FROM archive WHERE response_code = 200 AND user_id IS NOT NULL
            GROUP BY user_id HAVING views > 0
        """
        assert_rows_equal([row[:5] for row in rows], ask(data, query))
        assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})

    @pytest.mark.parametrize("seed", range(3))
    def test_finds_six_compact_clusters(self, spark, sample_data, seed):
        visitors_pdf = (
            visitor_segments(spark, sample_data, seed).toPandas().set_index("user_id")
        )
        segment = visitors_pdf.pop("segment")
        features = np.log1p(visitors_pdf)
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(segment).mean()
        squared_distances = pd.DataFrame(
            {s: ((features - centroids.loc[s]) ** 2).sum(axis=1) for s in range(6)}
        )
        assert (squared_distances.idxmin(axis=1) == segment).mean() >= 0.95
        inertia = sum(squared_distances[s][segment == s].sum() for s in range(6))
        assert inertia <= 0.25 * (features**2).sum().sum()

    def test_identical_visitors_form_one_segment(self, spark, tmp_path):
        views = to_archive_rows(event(VIEW, user_id=user_id) for user_id in "ab")
        segments_df = visitor_segments(spark, write_tables(tmp_path, view_events=views))
        assert_rows_equal(segments_df, [(user_id, 1, 0, 1, 1, 0) for user_id in "ab"])


class TestForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, sample_data):
        query = """
            SELECT product_category, timestamp::DATE - DATE '2025-02-17', count(*) FROM archive
            WHERE kind = 'purchase' AND response_code = 200 GROUP BY ALL
        """
        counts = ask(sample_data, query)
        demand = Counter({row[:2]: row[2] for row in counts if None not in row})
        rows = normalize_rows(forecast_category_demand(spark, sample_data))
        rows = [
            (category, (day - CUTOFF.date()).days, *rest)
            for category, day, *rest in rows
        ]
        train_categories = {category for category, day in demand if day < 0}
        expected = [
            (c, day, demand[c, day]) for c in train_categories for day in range(14)
        ]
        assert_rows_equal([row[:3] for row in rows], expected)
        absolute_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
        assert absolute_error <= 0.95 * sum(
            abs(n - demand[c, day % 7 - 7]) for c, day, n in expected
        )

    def test_ignores_purchases_after_cutoff(self, spark, odd_data, tmp_path):
        full_df = forecast_category_demand(spark, odd_data).drop("actual")
        train_only_df = forecast_category_demand(
            spark, write_edge_case_tables_until(tmp_path, at(days=-14))
        )
        assert_rows_equal(train_only_df.drop("actual"), full_df)
        assert all(0 <= row.forecast < math.inf for row in full_df.collect())

    def test_captures_weekly_seasonality_and_ignores_one_day_spike(
        self, spark, tmp_path
    ):
        days = [day for day in range(-134, 0) for _ in range(6 - day % 7)] + [-16] * 50
        purchases = to_archive_rows(
            event(PURCHASE, timestamp=at(days=day)) for day in days
        )
        forecast_df = forecast_category_demand(
            spark, write_tables(tmp_path, purchase_events=purchases)
        )
        assert [
            row.forecast - row.actual for row in forecast_df.collect()
        ] == pytest.approx([0] * 14)

    def test_uses_history_long_before_cutoff(self, spark):
        days = [day for day in range(-134, -14) for _ in range(9 if day < -71 else 1)]
        purchases_df = archive(
            spark, PURCHASE, [event(PURCHASE, timestamp=at(days=d)) for d in days]
        )
        rows = compute_demand_forecast(purchases_df, CUTOFF.date()).collect()
        assert all(0 < row.forecast < 1 for row in rows)

    def test_extrapolates_fast_growth_with_damped_trend(self, spark):
        days = [day for day in range(-42, -14) for _ in range(round(200 * 1.08**day))]
        purchases_df = archive(
            spark, PURCHASE, [event(PURCHASE, timestamp=at(days=d)) for d in days]
        )
        rows = (
            compute_demand_forecast(purchases_df, CUTOFF.date(), 21)
            .orderBy("forecast_date")
            .collect()
        )
        week1, week2, week3 = (row.forecast for row in rows[::7])
        assert week1 > 60 and week2 / week1 > 1.3 and 1 < week3 / week2 < 1.3
