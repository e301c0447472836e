"""Serialize histogram-trained trees in MLlib's random forest model format."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchform.models.blocks import FOREST_MODEL
from matchform.models.histograms import NUM_BINS, Trees, gini, prune_redundant_splits
from matchform.runtime import create_small_df

_NODE_DATA_EXPR = """named_struct(
    'id', int(id),
    'prediction', double(wins > others),
    'impurity', impurity,
    'impurityStats', array(double(others), double(wins)),
    'rawCount', others + wins,
    'gain', if(is_split, gain, -1d),
    'leftChild', int(if(is_split, child, -1)),
    'rightChild', int(if(is_split, child + 1, -1)),
    'split', named_struct(
        'featureIndex', int(if(is_split, predictor, -1)),
        'leftCategoriesOrThreshold', if(is_split, array(threshold), array()),
        'numCategories', -1
    )
)"""


def _build_nodes_df(
    spark: SparkSession, trees: Trees, bin_edges: list[list[float]]
) -> DataFrame:
    is_split = prune_redundant_splits(trees)
    node_indices = np.arange(is_split.shape[1])
    is_reachable = is_split[:, node_indices // 2] | (node_indices == 1)
    node_ids, (tree, node) = is_reachable.cumsum(axis=1) - 1, is_reachable.nonzero()
    thresholds = np.array(
        [[*edges, *[0.0] * (NUM_BINS - len(edges))] for edges in bin_edges]
    )
    class_counts = trees.classes[is_reachable]
    columns = {
        "tree": tree,
        "id": node_ids[is_reachable],
        "child": node_ids[tree, 2 * node * is_split[is_reachable]],
        "is_split": is_split[is_reachable],
        "predictor": trees.predictor[is_reachable].astype(int),
        "threshold": thresholds[
            trees.predictor[is_reachable], trees.last_bin[is_reachable]
        ],
        "gain": trees.gain[is_reachable],
        "impurity": gini(class_counts),
        "others": class_counts[:, 0],
        "wins": class_counts[:, 1],
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "int(tree) AS treeID", f"{_NODE_DATA_EXPR} AS nodeData"
    )


def save_trees(
    spark: SparkSession,
    trees: Trees,
    bin_edges: list[list[float]],
    mllib_params: dict,
    path: str,
) -> None:
    """Save ``trees`` as an MLlib model in a new directory, taking split thresholds from ``bin_edges``."""
    n_trees = len(trees.gain)

    def build_metadata_json(
        kind: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.classification.{kind}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **base_metadata,
                "uid": uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    dimensions = {"numFeatures": len(bin_edges), "numClasses": 2, "numTrees": n_trees}
    forest_metadata = build_metadata_json(
        FOREST_MODEL, "forest", {**mllib_params, "impurity": "gini"}, **dimensions
    )
    tree_metadata = [
        (
            tree,
            build_metadata_json("DecisionTreeClassificationModel", f"tree_{tree}", {}),
            1.0,
        )
        for tree in range(n_trees)
    ]
    tree_metadata_df = create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    create_small_df(spark, [(forest_metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    _build_nodes_df(spark, trees, bin_edges).write.parquet(f"{path}/data")
