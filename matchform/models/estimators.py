"""Train and apply MLlib random forests and gradient-boosted trees on the model table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from matchform.columns import LABEL, MATCH_KEY, PREDICTORS
from matchform.models.blocks import (
    BOOSTED_MODEL,
    FEATURES_COL,
    FOREST_MODEL,
    MARGINS_COL,
    ROW_ID_COL,
    VALUES_COL,
    TreeBlock,
    Ensemble,
    with_margins,
)
from matchform.models.fit_log import compute_run_id
from matchform.models.forest_files import save_trees
from matchform.models.histograms import (
    BIN_CODES_COL,
    build_binned_dataset,
    get_bin_edges,
    fit_trees,
)
from matchform.operators.sampling import EXPERIMENT_SEED
from matchform.runtime import (
    cached,
    run_concurrently,
    create_scratch_dir,
    ensure_shared_dir,
)
from matchform.sources import files

# Maximum depth supported by MLlib, used when the requested depth is unlimited.
MAX_TREE_DEPTH = 30

# Budget for the estimated node count of a forest block (about 25 MB). A block always has at least one tree.
NODES_PER_BLOCK = 250_000

# Minimum row count for histogram-based forest training. Applies only if tree size is limited by depth, not row count.
ROWS_FOR_HISTOGRAMS = 200_000

# Each running fit builds its trees on the driver heap. Concurrent fits may use up to half of it in total.
_HEAP_BYTES_PER_NODE = 1000

# Oversubscribe the cores: a fit runs one short job per tree level and leaves its cores idle between jobs.
_FITS_PER_CORE_GROUP = 3

_CHECKPOINT_INTERVAL = 20
_MAX_ROWS_PER_TASK = 1_000_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TreeParams:
    """Ensemble hyperparameters: gradient-boosted trees if ``learning_rate`` is set, otherwise a random forest.

    ``max_depth=None`` means unlimited depth. ``max_features`` is ``sqrt``, ``log2``, or None for all predictors.
    """

    n_estimators: int
    max_depth: int | None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: str | None = "sqrt"
    learning_rate: float | None = None
    subsample: float | None = None

    @property
    def depth(self) -> int:
        return MAX_TREE_DEPTH if self.max_depth is None else self.max_depth

    @property
    def smallest_leaf(self) -> int:
        """The effective minimum leaf size. MLlib lacks ``min_samples_split``; leaves of half that size approximate it."""
        return max(self.min_samples_leaf, math.ceil(self.min_samples_split / 2))

    @property
    def predictors_per_split(self) -> int:
        subset_size_fn = {"sqrt": math.sqrt, "log2": math.log2, None: int}[
            self.max_features
        ]
        return int(subset_size_fn(len(PREDICTORS)))

    @property
    def kind(self) -> str:
        return FOREST_MODEL if self.learning_rate is None else BOOSTED_MODEL

    def nodes_per_tree(self, n_rows: int) -> int:
        """Estimate the node count of a tree trained on ``n_rows`` noisy rows."""
        return min(2 ** (self.depth + 1), 1 + n_rows // (2 + self.smallest_leaf))

    def block_sizes(self, n_rows: int) -> list[int]:
        """Return the number of trees per block for a fit on ``n_rows`` rows. Boosted trees always form one block."""
        max_trees_per_block = max(NODES_PER_BLOCK // self.nodes_per_tree(n_rows), 1)
        n_blocks = (
            math.ceil(self.n_estimators / max_trees_per_block)
            if self.kind == FOREST_MODEL
            else 1
        )
        return [(self.n_estimators + i) // n_blocks for i in reversed(range(n_blocks))]


# Default hyperparameters for untuned forests and boosted trees.
FIXED_FOREST = TreeParams(n_estimators=100, max_depth=10, min_samples_split=5)
FIXED_BOOSTER = TreeParams(
    n_estimators=100, max_depth=3, max_features=None, learning_rate=0.1, subsample=1.0
)


def _build_classifier(params: TreeParams, n_trees: int, seed: int) -> Estimator:
    common_params = {
        "featuresCol": FEATURES_COL,
        "labelCol": LABEL,
        "maxDepth": params.depth,
        "minInstancesPerNode": params.smallest_leaf,
        "featureSubsetStrategy": str(params.predictors_per_split),
        "seed": seed,
        # Caching each row's node ID avoids shipping the partial trees to every task at every level.
        "cacheNodeIds": params.kind == FOREST_MODEL,
        "checkpointInterval": _CHECKPOINT_INTERVAL,
    }
    if params.kind == FOREST_MODEL:
        return RandomForestClassifier(numTrees=n_trees, **common_params)
    boosting_params = {
        "stepSize": params.learning_rate,
        "subsamplingRate": params.subsample or 1.0,
    }
    return GBTClassifier(maxIter=n_trees, **boosting_params, **common_params)


def _get_num_training_tasks(n_rows: int, one_of_many: bool) -> int:
    """Return the number of tasks to use for a fit.

    Each task has a fixed overhead for its node statistics, so the optimum scales with the square root of the row
    count. Concurrent fits saturate the cluster together, so each performs better with fewer tasks.
    """
    optimal_tasks = math.sqrt(n_rows) / (160 if one_of_many else 40)
    return max(
        2 ** round(math.log2(max(1.0, optimal_tasks))),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )


def _estimate_heap_fraction(
    spark: SparkSession, candidates: Sequence[TreeParams], n_rows: int
) -> float:
    """Estimate the fraction of the driver heap needed to fit the largest block among ``candidates``."""
    max_nodes = max(
        params.block_sizes(n_rows)[0] * params.nodes_per_tree(n_rows)
        for params in candidates
    )
    return (
        max_nodes * _HEAP_BYTES_PER_NODE / spark._jvm.Runtime.getRuntime().maxMemory()
    )


def get_max_fits_in_heap(
    spark: SparkSession, candidates: Sequence[TreeParams], n_rows: int
) -> int:
    """Return how many concurrent fits on ``n_rows`` rows the driver heap can hold (at least one)."""
    return max(1, math.floor(0.5 / _estimate_heap_fraction(spark, candidates, n_rows)))


def get_fit_parallelism(
    spark: SparkSession,
    candidates: Sequence[TreeParams],
    n_rows: int,
    n_searches: int = 1,
) -> int:
    """Return how many concurrent fits on ``n_rows`` rows saturate the cluster, capped by the driver heap.

    The heap is divided equally among ``n_searches`` concurrent searches. Raises ``MemoryError`` up front if a single
    block would exceed the heap, rather than failing hours into training.
    """
    if (heap_fraction := _estimate_heap_fraction(spark, candidates, n_rows)) > 1:
        raise MemoryError(
            f"Trees on {n_rows} rows would take {heap_fraction:.1f} heaps. Use less depth or a larger heap."
        )
    n_core_groups = math.ceil(
        spark.sparkContext.defaultParallelism
        / _get_num_training_tasks(n_rows, one_of_many=True)
    )
    return max(
        1,
        min(
            _FITS_PER_CORE_GROUP * n_core_groups,
            get_max_fits_in_heap(spark, candidates, n_rows) // n_searches,
        ),
    )


def with_features(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add ``predictors`` as both an MLlib feature vector and a plain array for batch scoring.

    Spark prunes whichever column is unused. Nulls become NaN in both.
    """
    values = array(
        *[expr(f"coalesce(double(`{name}`), double('NaN'))") for name in predictors]
    )
    assembled_df = VectorAssembler(
        inputCols=list(predictors), outputCol=FEATURES_COL, handleInvalid="keep"
    ).transform(rows)
    return assembled_df.withColumn(VALUES_COL, values)


def training_set(
    rows: DataFrame, n_rows: int, keep: Sequence[str] = (), one_of_many: bool = False
) -> DataFrame:
    """Checkpoint the features, label, ``keep`` columns and a row ID, partitioned and sorted by key.

    MLlib samples rows by position, so a deterministic layout gives the same model regardless of input order,
    cluster size or executor loss.
    """
    ensure_shared_dir(rows.sparkSession)
    n_partitions = _get_num_training_tasks(n_rows, one_of_many)
    partitioned_df = rows.repartition(n_partitions, *MATCH_KEY).sortWithinPartitions(
        *MATCH_KEY, *keep
    )
    label = col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_LABEL_METADATA)
    row_id = monotonically_increasing_id().alias(ROW_ID_COL)
    return (
        with_features(partitioned_df, PREDICTORS)
        .select(FEATURES_COL, label, *keep, row_id)
        .checkpoint()
    )


def should_use_histograms(
    params: TreeParams, n_rows: int, kind: str = FOREST_MODEL
) -> bool:
    """Return whether to use histogram-based training.

    Histograms allocate space for every possible node, most of which deep trees would leave unused.
    """
    is_depth_limited = (
        2
        < 2 ** (params.depth + 1)
        <= min(params.nodes_per_tree(n_rows), NODES_PER_BLOCK)
    )
    return params.kind == kind and n_rows >= ROWS_FOR_HISTOGRAMS and is_depth_limited


def _fit_block(
    prepared: DataFrame, params: TreeParams, seed: int, number: int, n_trees: int
) -> TreeBlock:
    # MLlib adds the partition index to its seed, so block seeds must be far apart to avoid overlap.
    spark = prepared.sparkSession
    seed = seed + (number << 32)
    classifier = _build_classifier(params, n_trees, seed)
    if BIN_CODES_COL not in prepared.columns:
        return TreeBlock(spark, params.kind, classifier._fit_java(prepared))
    trees = fit_trees(
        prepared,
        n_trees,
        params.depth,
        params.predictors_per_split,
        params.smallest_leaf,
        seed,
    )
    mllib_params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    path = f"{create_scratch_dir(spark)}/forest"
    save_trees(spark, trees, get_bin_edges(prepared), mllib_params, path)
    return TreeBlock.load(spark, params.kind, path)


def fit_blocks(
    prepared: DataFrame,
    n_rows: int,
    params: TreeParams,
    seed: int,
    rows: DataFrame | None = None,
) -> Iterator[TreeBlock]:
    """Lazily fit and yield blocks on the output of ``training_set``, or a non-empty subset of it.

    If the source model-table ``rows`` are given, histogram-based training is used in the same cases as in ``fit``.
    """
    if rows is not None and should_use_histograms(params, n_rows):
        with cached(build_binned_dataset(rows, n_rows, seed)) as binned_df:
            yield from fit_blocks(binned_df, n_rows, params, seed)
    else:
        yield from (
            _fit_block(prepared, params, seed, *block_spec)
            for block_spec in enumerate(params.block_sizes(n_rows))
        )


def _get_or_fit_block_path(
    prepared: DataFrame,
    params: TreeParams,
    seed: int,
    folder: str,
    number: int,
    n_trees: int,
) -> str:
    """Return a block's path, fitting and saving the block first unless its completion marker exists."""
    spark = prepared.sparkSession
    path = f"{folder}/{number}"
    if files.read_json(spark, f"{path}.json") is None:
        _fit_block(prepared, params, seed, number, n_trees).save(path)
        files.write_json(spark, f"{path}.json", {"n_trees": n_trees})
    return path


def fit(
    rows: DataFrame,
    params: TreeParams = FIXED_FOREST,
    seed: int = EXPERIMENT_SEED,
    one_of_many: bool = False,
    n_rows: int | None = None,
    blocks_dir: str | None = None,
    n_searches: int = 1,
) -> Ensemble | None:
    """Fit an ensemble on model-table rows, or return None if there are none. Pass ``n_rows`` to skip the count.

    The blocks of a large forest are fitted concurrently and saved as they finish, either to the shared scratch
    directory or to ``blocks_dir``, which outlives the application. With ``blocks_dir``, an interrupted run resumes by
    fitting only the missing blocks. Blocks for other data, parameters or seeds use separate subdirectories and are
    never reused. When part of one of ``n_searches`` concurrent searches, the fit stays within its share of the heap.
    """
    spark, n_rows = rows.sparkSession, rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        return None
    sizes = params.block_sizes(n_rows)
    parallelism = get_fit_parallelism(spark, [params], n_rows, n_searches)

    def fit_all_blocks(prepared: DataFrame) -> list[TreeBlock | str]:
        if len(sizes) == 1:
            return list(fit_blocks(prepared, n_rows, params, seed))
        run_dir = (
            f"{blocks_dir}/{compute_run_id(prepared, (params, seed, sizes))}"
            if blocks_dir
            else create_scratch_dir(spark)
        )
        fit_fns = [
            partial(
                _get_or_fit_block_path, prepared, params, seed, run_dir, *block_spec
            )
            for block_spec in enumerate(sizes)
        ]
        return run_concurrently(
            spark, fit_fns, 1 if one_of_many else parallelism, pools="blocks"
        )

    if should_use_histograms(params, n_rows):
        with cached(build_binned_dataset(rows, n_rows, seed, one_of_many)) as binned_df:
            blocks = fit_all_blocks(binned_df)
    else:
        blocks = fit_all_blocks(training_set(rows, n_rows, one_of_many=one_of_many))
    return Ensemble(params.kind, list(PREDICTORS), params.n_estimators, blocks)


def with_prediction(
    rows: DataFrame,
    model: Ensemble | None,
    name: str = "predicted",
    condition: Column | None = None,
) -> DataFrame:
    """Add the predicted class (0 or 1), with ties resolved to 0.

    The prediction is null if ``model`` is None, or where ``condition`` is given and not true. Multi-block models
    score the rows eagerly.
    """
    if model is None:
        return rows.withColumn(name, lit(None).cast("int"))
    scored_df = with_margins(
        with_features(rows, model.predictors),
        model.each_block(rows.sparkSession),
        [model.n_trees],
    )
    is_win = col(MARGINS_COL)[0] > 0
    return scored_df.select(
        *rows.columns,
        (is_win if condition is None else when(condition, is_win))
        .cast("int")
        .alias(name),
    )


def get_feature_importances(spark: SparkSession, model: Ensemble) -> dict[str, float]:
    """Return the normalized impurity-based importance of each predictor across all blocks."""
    importances = sum(
        block.n_trees * np.array(block.importances())
        for block in model.each_block(spark)
    )
    return dict(
        zip(model.predictors, (importances / (importances.sum() or 1)).tolist())
    )
