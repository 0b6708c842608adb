"""Compare queries with row-by-row Python reference implementations on the edge-case tables.

These tables contain ties, nulls, duplicate rows, gaps of exactly 1,200 seconds and events on both boundaries
of the revisit window.
"""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cached_property
from itertools import pairwise, product
from statistics import fmean, multimode
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shoptrail.plans import (
    activity,
    integers,
    page_features,
    revisits,
    sessions,
    similarity,
)
from shoptrail.schemas import MEASURES
from tests.support import SECONDS_PER_DAY, pairwise_auc

REFERENCE_IMPLEMENTATIONS = {}


def register_reference(query):
    return lambda reference_fn: REFERENCE_IMPLEMENTATIONS.setdefault(
        query, reference_fn
    )


def nulls_first(values):
    return [
        (value is not None, round(value, 9) if isinstance(value, float) else value)
        for value in values
    ]


def nearly(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class ReferenceTables:
    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def log(self):
        return sorted(
            self.rows("behavior_log"),
            key=lambda e: nulls_first(
                [e.epoch_s, e.item_id, e.behavior, e.category_id]
            ),
        )

    @cached_property
    def watched(self):
        return {row.item_id for row in self.rows("item_watchlist")} - {None}

    @cached_property
    def judged(self):
        return [page for page in self.rows("labeled_pages") if page.label in (0, 1)]

    @cached_property
    def interactions(self):
        return [event for event in self.log if event.behavior not in (None, "pv")]

    @cached_property
    def items_of(self):
        return {
            user: {e.item_id for e in events}
            for user, events in group_by(self.interactions, lambda e: e.user_id).items()
        }

    def sessions(self, gap_s=1_200):
        for events in group_by(self.log, lambda event: event.user_id).values():
            boundaries = [
                i
                for i in range(1, len(events))
                if events[i].epoch_s - events[i - 1].epoch_s > gap_s
            ]
            yield from enumerate(
                (
                    events[start:end]
                    for start, end in pairwise([0, *boundaries, len(events)])
                ),
                start=1,
            )

    def lasting_sessions(self):
        return [session for _, session in self.sessions() if duration(session)]

    def co_counts(self, item):
        return Counter(
            event.item_id
            for event in self.interactions
            if item in self.items_of[event.user_id]
        )

    def neighbors(self, item, k=20):
        counts = self.co_counts(item)
        nearest = sorted(
            counts.keys() - {item}, key=lambda neighbor: (-counts[neighbor], neighbor)
        )[:k]
        return {
            neighbor: math.sqrt(counts[neighbor] / counts[item]) for neighbor in nearest
        }

    def followups(self, purchase, join_key):
        later_events = (
            e
            for e in self.log
            if e.user_id == purchase.user_id
            and 1 <= e.epoch_s - purchase.epoch_s <= 28 * SECONDS_PER_DAY
        )
        return [
            event
            for event in later_events
            if getattr(event, join_key) == getattr(purchase, join_key)
        ]


def duration(session):
    return session[-1].epoch_s - session[0].epoch_s


def get_session_start(session):
    return datetime.fromtimestamp(session[0].epoch_s, timezone.utc)


def count_sessions_with_behavior(session_group, behavior):
    return sum(
        any(event.behavior == behavior for event in session)
        for session in session_group
    )


def get_measure_or_zero(page, name):
    value = getattr(page, name)
    return value + 0.0 if value is not None and math.isfinite(value) else 0.0


def compute_transition_matrix(transitions):
    outgoing_counts = Counter(state for state, _ in transitions)
    return [
        (*transition, count, count / outgoing_counts[transition[0]])
        for transition, count in Counter(transitions).items()
    ]


@register_reference(sessions.user_timeline)
def numbered_steps(tables):
    for user, events in group_by(tables.log, lambda event: event.user_id).items():
        for i, e in enumerate(events):
            gap_s = e.epoch_s - events[i - 1].epoch_s if i else None
            yield user, i + 1, e.item_id, e.category_id, e.behavior, e.epoch_s, gap_s


@register_reference(sessions.sessionize_events)
def events_with_sessions(tables):
    return [
        (*vars(event).values(), session_no, session[0].epoch_s)
        for session_no, session in tables.sessions()
        for event in session
    ]


@register_reference(sessions.user_session_summary)
def summaries(tables):
    for user, user_sessions in group_by(
        tables.lasting_sessions(), lambda session: session[0].user_id
    ).items():
        durations = list(map(duration, user_sessions))
        modal_hour = min(
            multimode(get_session_start(session).hour for session in user_sessions)
        )
        yield user, len(user_sessions), count_sessions_with_behavior(
            user_sessions, "buy"
        ), sum(durations), max(durations), fmean(map(len, user_sessions)), modal_hour


@register_reference(sessions.weekly_session_grid)
def hours_of_the_week(tables):
    sessions_by_hour = group_by(
        tables.lasting_sessions(),
        lambda session: (
            get_session_start(session).weekday(),
            get_session_start(session).hour,
        ),
    )
    for weekday_hour in product(range(7), range(24)):
        hour_sessions = sessions_by_hour[weekday_hour]
        session_counts = [
            count_sessions_with_behavior(hour_sessions, behavior)
            for behavior in ("cart", "fav", "buy")
        ]
        yield *weekday_hour, len(hour_sessions), *session_counts, (
            session_counts[-1] / len(hour_sessions) if hour_sessions else None
        )


@register_reference(sessions.item_transitions)
def item_moves(tables):
    return compute_transition_matrix(
        [
            (a.item_id, b.item_id)
            for _, session in tables.sessions()
            for a, b in pairwise(session)
        ]
    )


@register_reference(sessions.behavior_transitions)
def behavior_moves(tables):
    events_by_user = group_by(
        (event for event in tables.log if event.behavior is not None),
        lambda event: event.user_id,
    )
    event_pairs = (
        pair for events in events_by_user.values() for pair in pairwise(events)
    )
    return compute_transition_matrix(
        [
            (a.behavior, b.behavior)
            for a, b in event_pairs
            if b.epoch_s - a.epoch_s <= 1_200
        ]
    )


@register_reference(sessions.session_gap_sensitivity)
def sessions_by_limit(tables):
    for gap_s in (300, 600, 1_200, 1_800, 3_600):
        all_sessions = [session for _, session in tables.sessions(gap_s)]
        yield gap_s, len(all_sessions), fmean(map(len, all_sessions)), fmean(
            map(duration, all_sessions)
        )


@register_reference(activity.category_funnel)
def funnels(tables):
    def has_stage(journey, stage):
        return any(event.behavior in stage for event in journey)

    def has_conversion(journey, from_stage, to_stage):
        return any(
            a.behavior in from_stage
            and b.behavior in to_stage
            and a.epoch_s <= b.epoch_s
            for a, b in product(journey, repeat=2)
        )

    view = ["pv"]
    shortlist = ["cart", "fav"]
    buy = ["buy"]
    categorized_events = (
        event for event in tables.log if event.category_id is not None
    )
    for category, events in group_by(
        categorized_events, lambda event: event.category_id
    ).items():
        journeys = group_by(
            events, lambda event: (event.user_id, event.item_id)
        ).values()
        stage_counts = [
            sum(has_stage(journey, stage) for journey in journeys)
            for stage in (view, shortlist, buy)
        ]
        conversion_counts = [
            sum(has_conversion(journey, *stage_pair) for journey in journeys)
            for stage_pair in ((view, shortlist), (view, buy), (shortlist, buy))
        ]
        yield category, *stage_counts, *conversion_counts, (
            conversion_counts[1] / stage_counts[0] if stage_counts[0] else None
        )


@register_reference(revisits.category_revisits)
def returns_to_categories(tables):
    for category in {event.category_id for event in tables.log} - {None}:
        purchases = [
            event
            for event in tables.log
            if (event.category_id, event.behavior) == (category, "buy")
        ]
        other_item_flags = [
            [
                event.item_id != purchase.item_id
                for event in tables.followups(purchase, "category_id")
            ]
            for purchase in purchases
        ]
        yield category, len(purchases), sum(map(len, other_item_flags)), sum(
            map(sum, other_item_flags)
        ), sum(map(bool, other_item_flags))


@register_reference(revisits.watchlist_revisit_score)
def watched_scores(tables):
    purchases_by_item = {
        item: [e for e in tables.log if (e.item_id, e.behavior) == (item, "buy")]
        for item in tables.watched
    }
    revisit_counts = {
        item: sum(len(tables.followups(purchase, "item_id")) for purchase in purchases)
        for item, purchases in purchases_by_item.items()
    }
    mean_revisits = (
        sum(revisit_counts.values()) / sum(map(bool, purchases_by_item.values()))
        + 0.001
    )
    purchase_shares = {
        item: len(purchases) / sum(map(len, purchases_by_item.values()))
        for item, purchases in purchases_by_item.items()
    }
    raw_scores = {
        item: purchase_shares[item] * abs(revisit_counts[item] - mean_revisits)
        for item in purchases_by_item
    }
    return [
        (
            item,
            len(purchases_by_item[item]),
            revisit_counts[item],
            purchase_shares[item],
            raw_scores[item] / math.hypot(*raw_scores.values()),
        )
        for item in purchases_by_item
    ]


@register_reference(similarity.watchlist_audience_interactions)
def audience_rows(tables):
    audience_events = (
        event
        for event in tables.interactions
        if tables.items_of[event.user_id] & tables.watched
    )
    return [
        (e.user_id, e.item_id, e.behavior, e.epoch_s, e.item_id in tables.watched)
        for e in audience_events
    ]


@register_reference(similarity.watchlist_item_neighbors)
def watched_similarities(tables):
    for item in tables.watched:
        counts = tables.co_counts(item)
        yield from (
            (item, neighbor, counts[item], count, math.sqrt(count / counts[item]))
            for neighbor, count in counts.items()
        )


@register_reference(similarity.user_recommendations)
def recommendations(tables):
    for user, items in tables.items_of.items():
        scores = sum((Counter(tables.neighbors(item)) for item in items), Counter())
        top_candidates = sorted(
            (-round(score, 6), item)
            for item, score in scores.items()
            if item not in items
        )[:10]
        yield from (
            (user, rank, item, scores[item])
            for rank, (_, item) in enumerate(top_candidates, start=1)
        )


@register_reference(similarity.neighbor_backtest)
def backtest(tables):
    holdout_items = defaultdict(set)
    int_pattern = "( *[+-]?[0-9]+ *)"
    for row in tables.rows("behavior_lines"):
        fields = re.match(
            f"{int_pattern},{int_pattern},{int_pattern},([^,]*),{int_pattern}(?:,|$)",
            row.line,
        )
        if (
            fields
            and fields[4] != "pv"
            and all(-(2**63) <= int(fields[i]) < 2**63 for i in (1, 2, 3, 5))
        ):
            holdout_items[int(fields[1])].add(int(fields[2]))
    train_items = {
        user: items for user, items in tables.items_of.items() if user in holdout_items
    }
    targets = {
        (user, item)
        for user in train_items
        for item in holdout_items[user] - train_items[user]
    }
    for k in (1, 5, 20):
        predictions = {
            (user, neighbor)
            for user in train_items
            for item in train_items[user]
            for neighbor in tables.neighbors(item, k).keys() - train_items[user]
        }
        hits = len(predictions & targets)
        yield k, len(train_items), len(predictions), len(targets), hits, hits / len(
            targets
        )


@register_reference(page_features.roc_curve)
def curve(tables):
    label_counts = Counter(page.label for page in tables.judged)
    for point_no, threshold in enumerate(
        sorted({get_measure_or_zero(page, "markup_share") for page in tables.judged}),
        start=1,
    ):
        predicted_positives = Counter(
            page.label
            for page in tables.judged
            if get_measure_or_zero(page, "markup_share") <= threshold
        )
        yield point_no, threshold, predicted_positives[1], predicted_positives[
            0
        ], predicted_positives[1] / label_counts[1], predicted_positives[
            0
        ] / label_counts[
            0
        ]


@register_reference(page_features.measure_auc)
def measure_areas(tables):
    labels = [page.label for page in tables.judged]
    auc_by_measure = {
        name: pairwise_auc(
            [get_measure_or_zero(page, name) for page in tables.judged], labels
        )
        for name in MEASURES
    }
    ranked_measures = enumerate(
        sorted(MEASURES, key=lambda name: -auc_by_measure[name]), start=1
    )
    return [
        (name, labels.count(1), labels.count(0), auc_by_measure[name], rank)
        for rank, name in ranked_measures
    ]


@register_reference(page_features.linear_page_scores)
def page_scores(tables):
    for page in tables.rows("labeled_pages"):
        margin = (
            0.125
            + 0.125 * get_measure_or_zero(page, "list_entries")
            - 0.25 * get_measure_or_zero(page, "date_mentions")
        )
        margin += (
            (page.category == "cooking")
            - (page.category == "matchday")
            - 0.5 * get_measure_or_zero(page, "has_byline")
        )
        prediction = int(margin > 0)
        yield page.page_id, margin, 1 / (1 + math.exp(-margin)), prediction, (
            "ephemeral",
            "evergreen",
        )[prediction]


@register_reference(integers.extreme_values)
def extremes(tables):
    values = sorted(row.x for row in tables.rows("int_draws"))
    values_by_side = {"smallest": values[:1_500], "largest": values[::-1][:3_000]}
    return [
        (side, rank, x)
        for side, side_values in values_by_side.items()
        for rank, x in enumerate(side_values, start=1)
    ]


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(
            lambda query_fn: query_fn(spark, awkward_tables).collect(), query
        )
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_python_reference(results, awkward_tables, query):
    actual = sorted(map(tuple, results[query].result()), key=nulls_first)
    expected = sorted(
        REFERENCE_IMPLEMENTATIONS[query](ReferenceTables(awkward_tables)),
        key=nulls_first,
    )
    assert expected and actual == [tuple(map(nearly, row)) for row in expected]
