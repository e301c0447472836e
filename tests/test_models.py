import json
import weakref
from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler

from matchform.columns import PREDICTORS
from matchform.models import estimators
from matchform.models.blocks import FEATURES_COL
from matchform.models.estimators import (
    FIXED_FOREST,
    TreeParams,
    fit,
    get_fit_parallelism,
)
from tests.support import model_table

SMALL_FOREST_PARAMS = TreeParams(n_estimators=12, max_depth=4)
SMALL_BOOSTER_PARAMS = TreeParams(
    n_estimators=3, max_depth=2, max_features=None, learning_rate=0.2, subsample=0.8
)


def test_tree_params_map_to_mllib_params():
    assert (
        FIXED_FOREST.depth,
        FIXED_FOREST.smallest_leaf,
        FIXED_FOREST.predictors_per_split,
    ) == (10, 3, 3)
    assert replace(FIXED_FOREST, max_depth=None).depth == 30
    assert replace(FIXED_FOREST, min_samples_leaf=4).smallest_leaf == 4
    assert [
        replace(FIXED_FOREST, max_features=strategy).predictors_per_split
        for strategy in ("log2", None)
    ] == [3, 9]


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the node limit so that a block holds three deep trees trained on 300 rows."""
    monkeypatch.setattr(estimators, "NODES_PER_BLOCK", 310)


def assemble_features(df):
    return VectorAssembler(inputCols=PREDICTORS, outputCol=FEATURES_COL).transform(df)


def test_blocks_respect_node_limit_for_any_tree_and_row_count(spark):
    for params in (
        FIXED_FOREST,
        TreeParams(299, None),
        TreeParams(5000, 20, min_samples_leaf=4),
    ):
        for n_rows in (1, 13_000, 10**6, 10**11):
            sizes = params.block_sizes(n_rows)
            assert (
                sum(sizes) == params.n_estimators
                and sizes[0] == max(sizes) <= min(sizes) + 1
            )
            assert (
                sizes[0] == 1
                or sizes[0] * params.nodes_per_tree(n_rows)
                <= estimators.NODES_PER_BLOCK
            )
    assert FIXED_FOREST.block_sizes(10**11) == [
        100
    ] and SMALL_BOOSTER_PARAMS.block_sizes(10**11) == [3]
    with pytest.raises(MemoryError, match="less depth"):
        get_fit_parallelism(spark, [TreeParams(100, None)], 10**11)
