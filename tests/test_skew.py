"""Test that the generic operators return exact results and distribute a hot key holding a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id

from matchform.operators.keyed import (
    semi_join,
    earliest_per_key,
    salted_join,
    latest_per_key,
    lookup_join,
    anti_join,
)
from matchform.operators.ordering import with_dense_index, with_row_number
from matchform.runtime import materialize, create_small_df
from tests.support import collect_tuples

_rng = random.Random(4)
SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else f"k{_rng.randrange(200)}", _rng.randrange(1, 9))
    for n in range(900)
]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        create_small_df(
            spark, SKEWED_ROWS, "id int, key string, amount int"
        ).repartition(5)
    )


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_lookup_join_has_left_join_semantics(spark, rows, either_path):
    labels = {"hot": "H", "k1": "one", "unused": "U"}
    lookup_df = create_small_df(
        spark, [*labels.items(), (None, "null")], "key string, label string"
    )
    joined_df = lookup_join(
        rows.withColumn("key", nullif("key", lit("k2"))), lookup_df, ["key"], ["id"]
    )
    assert collect_tuples(joined_df, "id", "label") == [
        (row[0], labels.get(row[1])) for row in SKEWED_ROWS
    ]


def test_lookup_join_matches_int_and_long_keys(spark, rows, as_if_large):
    lookup_df = spark.range(9).select(
        col("id").alias("amount"), (-col("id")).alias("negated")
    )
    assert collect_tuples(
        lookup_join(rows, lookup_df, ["amount"], ["id"]), "id", "negated"
    ) == [(row[0], -row[2]) for row in SKEWED_ROWS]


@pytest.mark.parametrize("hot", ["hot", None])
def test_lookup_join_distributes_hot_key_across_partitions(rows, as_if_large, hot):
    lookup_df = rows.groupBy("key").count()
    joined_df = lookup_join(
        rows.replace("hot", hot, "key"), lookup_df, ["key"], ["id"]
    ).withColumn("task", spark_partition_id())
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == hot
    )
    assert len(rows_per_partition) >= 3
    assert max(rows_per_partition.values()) < 0.6 * sum(rows_per_partition.values())


def test_semi_join_and_anti_join_are_complementary(spark, rows, either_path):
    keys_df = create_small_df(
        spark, [("hot",), ("hot",), ("k1",), (None,)], "key string"
    )
    matched_rows = [row for row in SKEWED_ROWS if row[1] in ("hot", "k1")]
    assert collect_tuples(semi_join(rows, keys_df), *rows.columns) == matched_rows
    assert collect_tuples(anti_join(rows, keys_df), *rows.columns) == [
        row for row in SKEWED_ROWS if row not in matched_rows
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_emits_each_pair_once_for_duplicate_keys(spark, either_path, how):
    key_counts = {
        ("a", "b"): (40, 4),
        (None, "a"): (5, 30),
        ("a", None): (20, 0),
        (None, None): (1, 1),
        ("c", "c"): (0, 9),
    }
    left, right = (
        [
            (row_id, *key)
            for row_id, key in enumerate(
                key for key in key_counts for _ in range(key_counts[key][side])
            )
        ]
        for side in (0, 1)
    )
    unmatched = [None] if how == "left" else []
    expected = [
        (left_row[0], right_id)
        for left_row in left
        for right_id in [row[0] for row in right if row[1:] == left_row[1:]]
        or unmatched
    ]
    input_dfs = [
        create_small_df(spark, rows, f"{id_col} int, x string, y string")
        for id_col, rows in (("i", left), ("j", right))
    ]
    assert (
        collect_tuples(salted_join(*input_dfs, ["x", "y"], ["i"], ["j"], how), "i", "j")
        == expected
    )


def test_earliest_and_latest_per_key(rows):
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[2], row[0]))
    for operator, candidates in (
        (latest_per_key, sorted_rows),
        (earliest_per_key, sorted_rows[::-1]),
    ):
        expected = sorted({row[1]: row for row in candidates}.values())
        assert (
            collect_tuples(
                operator(rows, ["key"], ["amount", "id"]), "id", "key", "amount"
            )
            == expected
        )


def test_dense_index_follows_sort_order(rows, either_path):
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[1], -row[0]))
    indexed_df = with_dense_index(rows, ["key", desc("id")], "position")
    assert collect_tuples(indexed_df, "position", "id") == [
        (position, row[0]) for position, row in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize("weight", [None, "amount"])
def test_row_numbers_continue_across_blocks(rows, either_path, weight):
    running_totals, expected = Counter(), []
    for row_id, key, amount in reversed(SKEWED_ROWS):
        expected.append((row_id, running_totals[key] + 1))
        running_totals[key] += amount if weight else 1
    assert collect_tuples(
        with_row_number(rows, ["key"], [desc("id")], "place", weight), "id", "place"
    ) == sorted(expected)
