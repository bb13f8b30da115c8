"""Tests comparing the generic operators with brute-force implementations on random data with skewed keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from prefmatch.functions.lists import (
    any_between,
    contains_value,
    is_empty,
    sorted_distinct,
)
from prefmatch.operators import joins
from prefmatch.operators.components import connected_components
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.operators.overlap_counts import count_pairs
from prefmatch.operators.overlap_join import overlap_join
from prefmatch.operators.range_sums import sum_weights_in_ranges
from prefmatch.operators.rules import ListRule, TraitRule
from prefmatch.operators.user_index import UserIndex
from prefmatch.operators.windows import (
    distinct_times_with_previous,
    top_n_per_group,
    with_previous_time,
    with_row_number,
)
from tests.builders import at, make_df
from tests.comparing import assert_same_rows, rows
from tests.plans import count_join_output_rows

USER_SCHEMA = "id int, colours array<string>, shapes array<string>, size int"
JOB_SCHEMA = (
    "job int, job_colours array<string>, job_shapes array<string>, job_size int"
)

COLOUR = ListRule(
    "colour",
    "colours",
    "job_colours",
    is_empty,
    lambda colours: contains_value(colours, "any"),
)
SHAPE = ListRule(
    "shape", "shapes", "job_shapes", lambda shapes: contains_value(shapes, "any")
)
SIZE = TraitRule(
    "size", ("size",), ("job_size",), lambda: F.col("size") <= F.col("job_size")
)

# Pure-Python equivalents of the three rules, applied to (id, colours, shapes, size) tuples.
REFERENCE_PREDICATES = {
    COLOUR: lambda user, job: not user[1]
    or "any" in (job[1] or [])
    or has_overlap(user[1], job[1]),
    SHAPE: lambda user, job: "any" in (user[2] or []) or has_overlap(user[2], job[2]),
    SIZE: lambda user, job: user[3] <= job[3],
}


def has_overlap(left: list | None, right: list | None) -> bool:
    return bool(set(left or []) & set(right or []) - {None})


@pytest.fixture(params=["broadcast", "shuffled"])
def sides(request, spark, configure):
    """Random users and jobs as tuples and DataFrames, with arrays ranging from null or empty to unusually long."""
    if request.param == "shuffled":
        configure({joins.BROADCAST_LIMIT_SETTING: "1000"})
    rng = random.Random(request.param)
    values = [
        *"abcdefghijkl",
        "ab",
        "1:a",
        "1:a1:b",
        "-1/1:b",
        "*job",
        "*user",
        "",
        None,
    ] * 3 + ["any"]

    def make_random_list() -> list | None:
        return rng.choice(
            [
                None,
                *(
                    rng.choices(values, k=length)
                    for length in (0, 1, 2, 3, 4, 5, 6, 9, 20)
                ),
            ]
        )

    users, jobs = (
        [
            (i, make_random_list(), make_random_list(), rng.randrange(3))
            for i in range(80)
        ]
        for _ in range(2)
    )
    return (
        users,
        jobs,
        make_df(spark, USER_SCHEMA, users),
        make_df(spark, JOB_SCHEMA, jobs),
    )


def brute_force_pairs(users, jobs, rules) -> list[tuple[int, int]]:
    return [
        (user[0], job[0])
        for user, job in product(users, jobs)
        if all(REFERENCE_PREDICATES[rule](user, job) for rule in rules)
    ]


def test_overlap_join_returns_each_matching_pair_once(sides):
    users, jobs, users_df, jobs_df = sides
    pairs_df = overlap_join(users_df, jobs_df, list(REFERENCE_PREDICATES)).select(
        "id", "job"
    )
    assert rows(pairs_df) == Counter(
        brute_force_pairs(users, jobs, REFERENCE_PREDICATES)
    )


def test_overlap_join_broadcasts_small_user_side(sides, configure, capsys):
    users, jobs, users_df, jobs_df = sides
    configure({joins.BROADCAST_LIMIT_SETTING: "200000"})
    pairs_df = overlap_join(
        users_df.filter("id < 8"), jobs_df, list(REFERENCE_PREDICATES)
    ).select("id", "job")
    pairs_df.explain()
    assert "BuildLeft" in capsys.readouterr().out
    assert rows(pairs_df) == Counter(
        brute_force_pairs(users[:8], jobs, REFERENCE_PREDICATES)
    )


def test_count_pairs_matches_brute_force(sides):
    users, jobs, users_df, jobs_df = sides
    rule_sets = {
        "all": [COLOUR, SHAPE, SIZE],
        "lists": [COLOUR, SHAPE],
        "colour": [COLOUR],
        "shape": [SHAPE, SIZE],
    }
    counts = count_pairs(users_df, jobs_df, ["id"], rule_sets).collect()
    for name, rules in rule_sets.items():
        expected = Counter(user for user, _ in brute_force_pairs(users, jobs, rules))
        assert Counter({row.id: row[name] for row in counts}) == expected


def test_count_pairs_bounds_join_fan_out_for_eight_element_arrays(spark):
    rng = random.Random(8)
    users, jobs = (
        [(n, [f"c{i}" for i in rng.sample(range(49), 8)]) for n in range(2000)]
        for _ in range(2)
    )
    counts_df = count_pairs(
        make_df(spark, USER_SCHEMA, users),
        make_df(spark, JOB_SCHEMA, jobs),
        [],
        {"pairs": [COLOUR]},
    )
    assert count_join_output_rows(counts_df) < 3 * 2**8 * len(users)
    assert counts_df.first().pairs == len(brute_force_pairs(users, jobs, [COLOUR]))


def test_matches_and_counts_arrays_of_twenty_thousand_elements(spark):
    def make_rows(offset: int) -> list[tuple]:
        long_lists = [
            [f"c{i}" for i in range(start, start + 20_000)]
            for start in (offset, 3 * offset + 50_000)
        ]
        lists = [
            *long_lists,
            *([f"c{i}", f"c{i + 997}"] for i in range(0, 100_000, 997)),
            ["any"],
            [],
        ]
        return [
            (n, colours, ["a", "b", f"s{n % 3}"][n % 3 :], 0)
            for n, colours in enumerate(lists)
        ]

    users, jobs = make_rows(0), make_rows(15_000)
    expected = brute_force_pairs(users, jobs, REFERENCE_PREDICATES)
    dfs = (make_df(spark, USER_SCHEMA, users), make_df(spark, JOB_SCHEMA, jobs))
    assert rows(
        overlap_join(*dfs, list(REFERENCE_PREDICATES)).select("id", "job")
    ) == Counter(expected)
    assert count_pairs(
        *dfs, [], {"pairs": list(REFERENCE_PREDICATES)}
    ).first().pairs == len(expected)


def test_user_index_returns_only_candidates_for_small_job_batch(spark):
    colours = [["a", "b"], ["b"], ["c"], [], [f"c{i}" for i in range(100)]]
    index = UserIndex(make_df(spark, USER_SCHEMA, enumerate(colours)), COLOUR)
    for job_colours, expected in (
        (["a", "b"], [0, 1, 3, 4]),
        (["any"], [0, 1, 2, 3, 4]),
    ):
        assert (
            sorted(
                row.id
                for row in index.candidates(
                    make_df(spark, JOB_SCHEMA, [(0, job_colours)])
                ).collect()
            )
            == expected
        )


def test_rejects_rules_that_require_cross_join(spark):
    with pytest.raises(ValueError, match="list rule"):
        overlap_join(spark.range(1), spark.range(1), [SIZE])
    with pytest.raises(ValueError, match="list rule"):
        count_pairs(spark.range(1), spark.range(1), [], {"size": [SIZE]})


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("IF(id < 1000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs_df = joins.salted_join(left_df, right_df, ["key"])
    partition_sizes = [
        row[1]
        for row in pairs_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 1000 * 1000 + 2000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salt_factor_table_size_is_bounded_by_task_count(spark):
    keys_df = spark.range(1, 100_000).selectExpr("floor(100000 / id) AS key")
    assert (
        0
        < joins.compute_salt_factors(keys_df, keys_df, ["key"]).count()
        < joins.SPLITS_PER_TASK * get_shuffle_task_count(spark)
    )


def test_fits_broadcast_checks_bytes_not_row_count(spark, configure):
    configure({joins.BROADCAST_LIMIT_SETTING: "10000"})
    assert joins.fits_broadcast(spark.range(100))
    text_sql = "repeat('x', 10000)"
    for large_value_sql in (
        text_sql,
        f"array({text_sql})",
        f"struct({text_sql})",
        "sequence(0L, 2000L)",
    ):
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr(f"{large_value_sql} AS wide")
        )


def test_exploding_bundled_duplicates_restores_original_rows(spark):
    original_df = make_df(
        spark,
        "name string",
        [("many",)] * 1000 + [(None,)] * joins.BUNDLE_SIZE + [("one",)],
    )
    bundled_df = joins.bundle_copies(original_df)
    assert bundled_df.distinct().count() == 6
    assert_same_rows(joins.explode_duplicates(bundled_df), original_df)


def test_any_between_matches_brute_force_on_all_small_inputs(spark):
    lists = [
        None,
        *(
            [value for value in (3, None, 0, 4, 1, 3) if mask >> (value or 0) & 1]
            for mask in range(32)
        ),
    ]
    cases = list(product(lists, range(-1, 6), range(-1, 6)))
    result_df = make_df(
        spark, "items array<bigint>, low bigint, high bigint", cases
    ).withColumn(
        "hit", any_between(sorted_distinct(F.col("items")), F.col("low"), F.col("high"))
    )
    for items, low, high, hit in result_df.collect():
        assert hit == any(
            value is not None and low <= value <= high for value in items or []
        )


def test_sum_weights_in_ranges_across_byte_boundaries_and_signs(spark):
    rng = random.Random(5)
    numbers = [
        sign * 256**power + offset
        for sign in (1, -1)
        for power in range(8)
        for offset in (-1, 0, 1)
    ]
    numbers += [2**63 - 1, -(2**63), 7, 99]
    spans = [
        (rng.choice(numbers), rng.choice(numbers), rng.randint(1, 9))
        for _ in range(400)
    ]
    ranges = [(rng.choice(numbers), rng.choice(numbers)) for _ in range(400)]
    spans_df = make_df(spark, "start long, end long, weight long", spans)
    result_df = sum_weights_in_ranges(
        make_df(spark, "low long, high long", ranges), spans_df
    )
    expected = {
        (low, high): sum(
            weight for start, end, weight in spans if low <= start and end <= high
        )
        for low, high in ranges
    }
    assert Counter(
        {(row.low, row.high): row.weight for row in result_df.collect()}
    ) == Counter(expected)


@pytest.fixture(scope="module")
def events(spark):
    """Events with distinct timestamps around the epoch, many per hour, heavily skewed toward one group."""
    rng = random.Random(7)
    times = (
        at("1970-01-01") + timedelta(seconds=second)
        for second in rng.sample(range(-40_000, 40_000), 3000)
    )
    groups = ["hot"] * 10 + [None, *"abcdefghi"]
    records = [
        (rng.choice(groups), time, rng.choice([None, 1, 2, 3])) for time in times
    ]
    return make_df(spark, "owner string, time timestamp, score int", records)


@pytest.mark.parametrize("group", [["owner"], []])
def test_previous_time_matches_builtin_lag(events, group):
    expected_df = events.withColumn(
        "previous", F.lag("time").over(Window.partitionBy(*group).orderBy("time"))
    )
    assert_same_rows(with_previous_time(events, group, "time", "previous"), expected_df)
    deduplicated_df = distinct_times_with_previous(
        events.union(events), group, "time", "previous"
    )
    assert_same_rows(deduplicated_df, expected_df.select(*deduplicated_df.columns))


def test_top_n_and_row_number_match_builtin_window_functions(events, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    owner_window = Window.partitionBy("owner")
    order = [F.desc("score"), F.asc("time")]
    ranked_df = events.withColumn(
        "slot", F.row_number().over(owner_window.orderBy(*order))
    )
    assert_same_rows(with_row_number(events, ["owner"], order, "slot"), ranked_df)
    top_n_df = ranked_df.withColumn(
        "group_size", F.count("*").over(owner_window)
    ).filter("slot <= 5")
    assert_same_rows(
        top_n_per_group(events, ["owner"], order[:1], "time", 5).select(
            *top_n_df.columns
        ),
        top_n_df,
    )


def test_connected_components_on_random_graph_with_hub(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    edges += [(2000, leaf) for leaf in range(1000, 1200)]
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    expected = Counter(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )
    assert (
        rows(
            connected_components(
                make_df(spark, "node int, other int", [*edges, (5000, 5000)])
            )
        )
        == expected
    )
