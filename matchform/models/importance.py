"""Permutation importance: the drop in model accuracy when a predictor's values are randomly permuted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
)

from matchform.columns import LABEL, MATCH_KEY
from matchform.models.blocks import Ensemble
from matchform.models.estimators import with_prediction
from matchform.operators.ordering import with_dense_index
from matchform.operators.sampling import (
    EXPERIMENT_SEED,
    random_order,
    with_random_index,
)
from matchform.runtime import create_small_df, repartition_for_parallelism

DEFAULT_REPEATS = 5

# Partitions should be large enough to amortize task startup and small enough to sort in memory.
_FEWEST_VALUES_PER_TASK = 20_000
_MOST_VALUES_PER_TASK = 2_000_000

_IMPORTANCE_SCHEMA = """
    predictor string, n_test bigint, base_accuracy double, shuffled_accuracies array<double>, importance double
"""


def build_permuted_copies(
    df: DataFrame, columns: list[str], n_repeats: int, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Return one copy of ``df`` per ``column_no`` and ``repeat``, with that column permuted across all rows.

    Permutations are uniform and mutually independent. They are all generated in one distributed sort of the exploded
    values, which are then joined back on row index. The given ``columns`` are cast to double.
    """
    indexed_df = with_random_index(
        df.withColumns({name: col(name).cast("double") for name in columns}), seed
    )
    copy_key = ["column_no", "repeat"]
    n_rows = max(indexed_df.count(), 1)
    values_df = indexed_df.select(
        col("row_index").alias("origin"),
        posexplode(array(*columns)).alias(copy_key[0], "value"),
    )
    repeated_df = values_df.withColumn("repeat", explode(lit(list(range(n_repeats)))))
    n_copies = len(columns) * n_repeats
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_task_waves = math.ceil(n_copies * n_rows / (n_cores * _MOST_VALUES_PER_TASK))
    n_partitions = min(
        n_cores * n_task_waves, math.ceil(n_copies * n_rows / _FEWEST_VALUES_PER_TASK)
    )
    sort_order = random_order(
        col("column_no") * n_repeats + col("repeat"),
        n_copies,
        seed,
        [*copy_key, "origin"],
    )
    ranked_df = with_dense_index(repeated_df, sort_order, "row_index", n_partitions)
    permuted_df = ranked_df.select(
        *copy_key, "value", (col("row_index") % n_rows).alias("row_index")
    )
    # Each partition has one source row per ``n_copies`` values, so a shuffle hash join avoids re-sorting the values.
    build_side_df = indexed_df.repartition(n_partitions, "row_index").hint(
        "shuffle_hash"
    )
    joined_df = permuted_df.repartition(n_partitions, "row_index").join(
        build_side_df, "row_index"
    )
    permuted_cols = {
        name: expr(f"if(column_no = {column_no}, value, {name})")
        for column_no, name in enumerate(columns)
    }
    return joined_df.withColumns(permuted_cols).select(*df.columns, *copy_key)


def permutation_importance(
    df: DataFrame,
    model: Ensemble | None,
    n_repeats: int = DEFAULT_REPEATS,
    seed: int = EXPERIMENT_SEED,
) -> DataFrame:
    """Return the baseline accuracy, the accuracy after each permutation and the mean drop for each predictor.

    Unlike impurity-based importance, this is measured on held-out data and is not biased towards high-cardinality
    predictors. Returns an empty DataFrame if ``model`` is None or ``df`` is empty.
    """
    if n_repeats < 1:
        raise ValueError(
            f"Each predictor is shuffled at least once, not {n_repeats} times."
        )
    n_correct = count_if(col("predicted") == col(LABEL))
    n_rows, baseline_correct = (
        with_prediction(df, model).agg(count("predicted"), n_correct).first()
    )
    if not n_rows:
        return create_small_df(df.sparkSession, [], _IMPORTANCE_SCHEMA)

    input_df = df.select(*MATCH_KEY, *model.predictors, LABEL)
    scored_df = with_prediction(
        repartition_for_parallelism(
            build_permuted_copies(input_df, model.predictors, n_repeats, seed),
            *MATCH_KEY,
        ),
        model,
    )
    correct_counts = {
        (column_no, repeat): n
        for column_no, repeat, n in scored_df.groupBy("column_no", "repeat")
        .agg(n_correct)
        .collect()
    }

    def build_importance_row(column_no: int, name: str) -> tuple:
        permuted_correct = [
            correct_counts[column_no, repeat] for repeat in range(n_repeats)
        ]
        mean_accuracy_drop = (baseline_correct * n_repeats - sum(permuted_correct)) / (
            n_rows * n_repeats
        )
        return (
            name,
            n_rows,
            baseline_correct / n_rows,
            [n / n_rows for n in permuted_correct],
            mean_accuracy_drop,
        )

    return create_small_df(
        df.sparkSession,
        [build_importance_row(*predictor) for predictor in enumerate(model.predictors)],
        _IMPORTANCE_SCHEMA,
    )
