"""Check generic operators against brute-force results on small inputs with skew, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_same_rows, create_df, get_query_plan, to_tuples
from tillhouse.operators.asof import asof_join
from tillhouse.operators.baskets import frequent_pairs, frequent_itemsets
from tillhouse.operators.components import connected_components
from tillhouse.operators.keyed import max_row_per_key, find_new_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.running import row_count, add_running_aggregates
from tillhouse.operators.similarity import generate_candidate_pairs, set_similarity_join
from tillhouse.operators.spans import assign_session_starts


@pytest.fixture
def draw():
    return random.Random(5)


def sample_skewed_key(draw):
    return draw.choice([None, 0, 0, 0, 0, *range(1, 8)])


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id
        for partition_id, *_ in to_tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(spark, large_scale_plans, draw, how):
    df = create_df(
        spark, "n long, key long", [(n, sample_skewed_key(draw)) for n in range(300)]
    )
    lookup_df = create_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (1, None), (None, "c")]
    )
    joined_df = lookup_join(df.repartition(8, "n"), lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, ["key"], how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, large_scale_plans, hot_key
):
    df = spark.range(0, 9_000, 1, 16).selectExpr(
        f"if(id % 3 > 0, {hot_key}, id) AS key"
    )
    lookup_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 2 / 3
    assert max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 1 / 3
    assert (
        max_partition_fraction(
            lookup_join(df, lookup_df, ["key"], "left", key_counts=lookup_df)
        )
        < 1 / 3
    )


def test_small_lookup_derived_from_large_table_is_broadcast(spark):
    df = spark.range(10**7).selectExpr("id % 3 AS key")
    plan = get_query_plan(lookup_join(df, df.groupBy("key").count(), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_range_partitions(
    spark, large_scale_plans, draw, keys
):
    rows = [
        (sample_skewed_key(draw), n, draw.choice([None, *range(9)])) for n in range(300)
    ]
    expected = []
    for key, n, value in rows:
        group = [row for row in rows if not keys or row[0] == key]
        preceding = [row[2] for row in group if row[1] > n]
        running_max = max(
            (value for value in preceding if value is not None), default=None
        )
        total = sum(row[2] or 0 for row in group)
        expected.append((key, n, value, len(preceding) or None, running_max, total))
    result_df = add_running_aggregates(
        create_df(spark, "key long, n long, value long", rows),
        keys,
        [F.desc("n")],
        before={"ahead": row_count(), "greatest": (F.max, F.col("value"))},
        overall={"total": (F.sum, F.col("value"))},
    )
    assert_same_rows(result_df, expected)
    assert max_partition_fraction(result_df) < 0.5


def test_quantiles_are_exact(spark, large_scale_plans, draw):
    rows = [(sample_skewed_key(draw), draw.randrange(60)) for _ in range(400)]
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        ranks = [
            -(-len(values) * percentile // 100) for percentile in percentiles.values()
        ]
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    histogram_df = (
        create_df(spark, "key long, value long", rows).groupBy("key", "value").count()
    )
    assert_same_rows(
        exact_quantiles(histogram_df, ["key"], "value", percentiles), expected
    )


def test_asof_join_matches_latest_event_at_or_before_row_time(
    spark, large_scale_plans, draw
):
    def sample_key_and_time():
        return sample_skewed_key(draw), draw.choice([None, *range(30)])

    rows = [sample_key_and_time() for _ in range(200)]
    events = [(*sample_key_and_time(), n) for n in range(80)]
    expected = []
    for key, time in rows:
        candidates = [
            e[1:] for e in events if None not in (key, time, e[1]) and e[0] == key
        ]
        latest = max(
            (event for event in candidates if event[0] <= time), default=(None, None)
        )
        expected.append((key, time, *latest))
    joined_df = asof_join(
        create_df(spark, "key long, time long", rows),
        create_df(spark, "key long, time long, n long", events),
        keys=["key"],
        time="time",
        name="event",
    )
    assert_same_rows(
        joined_df.selectExpr("key", "time", "event.time AS since", "event.n"), expected
    )


def test_intervals_within_gap_share_a_session(spark, large_scale_plans, draw):
    intervals, gap = [], timedelta(minutes=3)
    for _ in range(200):
        start = datetime(2024, 3, 31) + timedelta(minutes=draw.randrange(500))
        duration = timedelta(minutes=draw.choice([0, 0, 1, 9]))
        intervals.append((sample_skewed_key(draw), start, start + duration))
    expected, sessions = set(), {}
    for key, start, end in sorted(intervals, key=lambda interval: interval[1]):
        session_start, session_end = sessions.get(key, (start, start))
        sessions[key] = start if start > session_end + gap else session_start, max(
            session_end, end
        )
        expected.add((key, start, sessions[key][0]))
    df = create_df(spark, "key long, start timestamp_ntz, end timestamp_ntz", intervals)
    assert_same_rows(assign_session_starts(df, ["key"], "start", "end", gap), expected)


@pytest.mark.parametrize("finish_at", [0, 100, 1_000])
def test_connected_components_handles_long_chains_and_stars(spark, draw, finish_at):
    chain = draw.sample(range(1_000), 300)
    star = range(2_000, 2_200)
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = create_df(spark, "a long, b long", edges)
    for node, component in to_tuples(connected_components(edges_df, finish_at)):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        sorted(chain),
        list(star),
    ]


@pytest.fixture
def baskets(draw):
    items = [f"item {i}" for i in range(14)]
    return [
        sorted(draw.sample(items, draw.choice([1, 2, 3, 5, 9, 12]))) for _ in range(40)
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket long, item string", rows)


@pytest.mark.parametrize("min_baskets, tile", [(1, 256), (7, 256), (7, 3)])
def test_pair_counts_are_exact_regardless_of_tile_size(
    spark, baskets, min_baskets, tile
):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    frequent = [pair for pair, count in pair_counts.items() if count >= min_baskets]
    expected = [
        (a, b, pair_counts[a, b], item_counts[a], item_counts[b]) for a, b in frequent
    ]
    assert_same_rows(
        frequent_pairs(create_basket_items_df(spark, baskets), min_baskets, tile),
        expected,
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    sizes = range(1, 13)
    itemset_counts = Counter(
        s for basket in baskets for size in sizes for s in combinations(basket, size)
    )
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 5
    ]
    assert max(len(items) for items, _ in expected) > 4
    assert_same_rows(
        frequent_itemsets(create_basket_items_df(spark, baskets), 5), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    spark, draw, threshold
):
    alphabets = ["abcdefghij", "abcdefghijklmnopqrst"] * 60
    left, right = (
        {
            frozenset(draw.sample(alphabet, draw.randint(0, len(alphabet))))
            for alphabet in alphabets
        }
        for _ in "lr"
    )
    expected = [
        (sorted(a), sorted(b), len(a & b) / len(a | b))
        for a in left
        for b in right
        if a and len(a & b) >= threshold * len(a | b)
    ]
    input_dfs = [
        create_df(spark, "words array<string>", [[sorted(s)] for s in x])
        for x in (left, right)
    ]
    assert_same_rows(set_similarity_join(*input_dfs, threshold), expected)


def test_candidate_pairs_grow_subquadratically_with_small_vocabulary(spark, draw):
    def compute_candidate_fraction(num_rows, vocab_size):
        words = [f"word {i}" for i in range(vocab_size)]
        rows = [
            [sorted(draw.sample(words, draw.randint(3, 5)))]
            for _ in range(2 * num_rows)
        ]
        input_dfs = [
            create_df(spark, "words array<string>", rows[side::2]) for side in (0, 1)
        ]
        return (
            generate_candidate_pairs(*input_dfs, Fraction(3, 4)).count() / num_rows**2
        )

    assert (
        2 * compute_candidate_fraction(2_000, 30)
        < compute_candidate_fraction(500, 20)
        < 0.01
    )


def test_max_row_per_key_takes_all_columns_from_same_row(spark):
    df = create_df(
        spark, "key long, a long, b string", [(1, 1, "x"), (1, 2, None), (1, None, "z")]
    )
    assert to_tuples(max_row_per_key(df, ["key"], ["a", "b"], n=F.count("*"))) == [
        (1, 2, None, 3)
    ]


def test_find_new_keys_uses_null_safe_equality(spark):
    incoming_df = create_df(
        spark, "a long, b string", [(1, None), (2, None), (2, None), (None, None)]
    )
    stored_df = create_df(
        spark, "a long, b string", [(1, None), (None, None), (3, "x")]
    )
    assert to_tuples(find_new_keys(incoming_df, stored_df, ["a", "b"])) == [(2, None)]
