"""Test distributed algorithms against plain Python equivalents on data with one hot key."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from cardmill.plans import graphs, grouping, joins, ordering
from tests.support import make_df, explain_plan, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key int, step long, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    keys = [0] * 1_500 + [None] * 400 + [rng.randint(1, 300) for _ in range(1_100)]
    steps = rng.sample(range(2**40), len(keys))
    values = rng.choices([1, 2, None], weights=[10, 1, 1], k=len(keys))
    return list(zip(keys, steps, values))


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_positions(spark, rows):
    result_df = ordering.with_position(make_df(spark, SCHEMA, rows), ["step"])
    expected = list(enumerate(sorted(step for _, step, _ in rows)))
    assert [
        tuple(row) for row in result_df.select("position", "step").collect()
    ] == expected
    assert largest_partition_share(result_df) < 0.2


def test_running_totals(spark, rows):
    totals = ordering.with_running_total(
        make_df(spark, SCHEMA, rows), ["key"], ["step"], F.col("step")
    )
    expected = {}
    for group in group_by_key(rows).values():
        steps = [step for _, step, _ in group]
        expected |= {
            step: (cumsum, sum(steps)) for step, cumsum in zip(steps, accumulate(steps))
        }
    assert {row[1]: row[3:] for row in collect_sorted_rows(totals)} == expected
    assert largest_partition_share(totals) < 0.2


@pytest.mark.parametrize("unchanged", ["value", "key"])
def test_streaks_span_block_boundaries(spark, rows, unchanged):
    result_df = ordering.with_streak_number(
        make_df(spark, SCHEMA, rows), ["key"], ["step"], [unchanged]
    )
    col_index = {"key": 0, "value": 2}[unchanged]
    expected = {
        row[1]: number
        for group in group_by_key(rows).values()
        for number, (_, streak) in enumerate(
            groupby(group, lambda row: row[col_index]), start=1
        )
        for row in streak
    }
    assert dict(collect_sorted_rows(result_df, "step", "streak")) == expected
    assert largest_partition_share(result_df) < 0.2


def test_ordering_handles_empty_input(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert ordering.with_position(empty_df, ["step"]).isEmpty()
    assert ordering.with_running_total(empty_df, ["key"], ["step"], F.lit(1)).isEmpty()
    assert ordering.with_streak_number(empty_df, [], ["step"], ["value"]).isEmpty()


def test_medians(spark, rows):
    rows_with_ties = [(key, step % 500, value) for key, step, value in rows]
    result_df = grouping.medians(
        make_df(spark, SCHEMA, rows_with_ties), ["key"], "step"
    )
    groups = group_by_key(rows_with_ties)
    expected = {
        key: statistics.median(row[1] for row in group) for key, group in groups.items()
    }
    assert dict(collect_sorted_rows(result_df, "key", "median")) == expected


def test_last_and_top_n_per_key_reduce_rows_before_shuffle(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    groups = group_by_key(rows).values()
    last_df = grouping.last_per_key(df, ["key"], ["step"])
    top_df = grouping.top_per_group(df, ["key"], ["step"], 2)
    assert set(collect_sorted_rows(last_df)) == {group[-1] for group in groups}
    assert set(collect_sorted_rows(top_df.drop("place"))) == {
        row for group in groups for row in group[:2]
    }
    assert "partial_max_by" in explain_plan(last_df)
    assert "row_number(), 2, Partial" in explain_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    left_df = make_df(spark, SCHEMA, rows)
    right_df = make_df(
        spark,
        "key long, label int",
        [(key, n) for key in range(0, 300, 2) for n in (1, 2)],
    )
    salted_df = joins.salted_join(left_df, right_df, "key", spread_by="step", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    assert (
        largest_partition_share(salted_df)
        < 0.3
        < largest_partition_share(left_df.join(right_df, "key", how))
    )


def test_lookup_join_broadcasts_only_a_small_table(spark, rows, monkeypatch):
    left_df = make_df(spark, SCHEMA, rows)
    lookup_df = make_df(
        spark, "key int, label string", [(key, "x" * 10) for key in range(100)]
    )
    broadcast_join_df = joins.lookup_join(left_df, lookup_df, "key", spread_by="step")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    shuffle_join_df = joins.lookup_join(left_df, lookup_df, "key", spread_by="step")
    assert "Broadcast" in explain_plan(
        broadcast_join_df
    ) and "Broadcast" not in explain_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_TASK", 30)


@pytest.fixture
def pointers(small_tasks):
    """Build a graph with a long chain, a star, cycles of varying length and a path into a cycle."""
    chain = {node: node + 1 for node in range(1, 41)}
    star = dict.fromkeys(range(100, 200), 20)
    cycles = {300: 301, 301: 300} | {
        400 + step: 400 + (step + 1) % 7 for step in range(7)
    }
    return chain | star | cycles | {500: 501, 501: 403}


def follow_pointers(pointers, node):
    path = [node]
    while path[-1] in pointers and pointers[path[-1]] not in path:
        path.append(pointers[path[-1]])
    return path, path[-1] in pointers


def test_follow_pointers(spark, pointers):
    result_df = graphs.follow_pointers(
        make_df(spark, "node long, target long", pointers.items())
    )
    traversals = [follow_pointers(pointers, node) for node in sorted(pointers)]
    assert collect_sorted_rows(result_df) == [
        (path[0], None, None) if has_cycle else (path[0], path[-1], len(path) - 1)
        for path, has_cycle in traversals
    ]


def test_list_ancestors(spark, pointers):
    nodes = sorted({*pointers, *pointers.values()})
    parents = make_df(
        spark, "node long, parent long", [(node, pointers.get(node)) for node in nodes]
    )
    traversals = [follow_pointers(pointers, node) for node in nodes]
    expected = [(path[0], path[1:], has_cycle) for path, has_cycle in traversals]
    assert collect_sorted_rows(graphs.list_ancestors(parents)) == expected


def test_connected_components_that_span_partitions(spark, small_tasks):
    rng = random.Random(3)
    nodes = rng.sample(range(-(2**62), 2**62, 2**20), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    pairs = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    rng.shuffle(edges)

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        labels = graphs.connected_components(make_df(spark, "a long, b long", edges))

    components = defaultdict(set)
    for node, label in collect_sorted_rows(labels):
        components[label].add(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert set(map(frozenset, components.values())) == set(map(frozenset, expected))
