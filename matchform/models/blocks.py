"""Tree ensembles split into blocks that are scored separately and then aggregated.

MLlib holds the entire model on the driver and ships it to every task. Deep trees grow with the training data, so a
large forest soon exceeds both driver and executor memory. Because the trees of a forest are independent, it can be
fitted, saved and scored a few trees at a time, with the blocks' ``rawPrediction`` votes summed in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, monotonically_increasing_id, unwrap_udt

from matchform.models import voting
from matchform.runtime import (
    estimate_size_bytes,
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

FEATURES_COL = "_features"
VALUES_COL = "_values"
ROW_ID_COL = "_row"
MARGINS_COL = "_leads"

FOREST_MODEL = "RandomForestClassificationModel"
BOOSTED_MODEL = "GBTClassificationModel"

# Fixed-point scale. Votes are summed as integers so the result does not depend on summation order.
VOTE_SCALE = 1 << 40

# Minimum input size at which flattening a forest for batch scoring is worth the overhead.
BATCH_VOTE_THRESHOLD_BYTES = 1 << 20


def _get_jvm_model_class(spark: SparkSession, kind: str):
    if kind not in (FOREST_MODEL, BOOSTED_MODEL):
        raise ValueError(f"Unknown kind of model {kind!r}.")
    return getattr(spark._jvm, f"org.apache.spark.ml.classification.{kind}")


@dataclass(frozen=True, eq=False)
class TreeBlock:
    """A subset of an ensemble's trees, held as a single MLlib model.

    The model stays in the JVM because PySpark's wrapper creates an object per tree, which takes longer than
    fitting a small tree.
    """

    spark: SparkSession
    kind: str
    model: JavaObject

    @classmethod
    def load(cls, spark: SparkSession, kind: str, path: str) -> TreeBlock:
        return cls(spark, kind, _get_jvm_model_class(spark, kind).load(path))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @property
    def n_trees(self) -> int:
        return len(self.model.trees())

    def depth(self) -> int:
        """Return the depth of the deepest tree."""
        return max(tree.depth() for tree in self.model.trees())

    def importances(self) -> list[float]:
        """Return the normalized impurity-based importance of each predictor in this block."""
        return list(self.model.featureImportances().toArray())

    @cached_property
    def flat(self) -> voting.FlatForest:
        """The forest flattened into arrays. Saving the model is the only way to export MLlib's nodes in bulk."""
        with short_lived_scratch(self.spark):
            path = f"{create_scratch_dir(self.spark)}/forest"
            self.model.write().save(path)
            return voting.flatten(
                self.spark.read.parquet(f"{path}/data"), self.model.numFeatures()
            )

    def part(self, start: int, end: int) -> TreeBlock:
        """Return the trees in ``[start, end)`` as a block. The margins of all slices sum to the full block's margin."""
        if (start, end) == (0, self.n_trees):
            return self
        trees = self.model.trees()[start:end]
        if self.kind == FOREST_MODEL:
            model_args = trees, self.model.numFeatures(), self.model.numClasses()
        else:
            model_args = (
                f"{self.model.uid()}_{start}_{end}",
                trees,
                self.model.treeWeights()[start:end],
            )
        return TreeBlock(
            self.spark,
            self.kind,
            _get_jvm_model_class(self.spark, self.kind)(*model_args),
        )

    def with_lead(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add this block's vote margin (win votes minus non-win votes), scaled by ``VOTE_SCALE``."""
        model = (
            self.model.setFeaturesCol(FEATURES_COL)
            .setPredictionCol("")
            .setProbabilityCol("")
        )
        scored_df = DataFrame(
            model.setRawPredictionCol("_votes").transform(df._jdf), df.sparkSession
        )
        margin_expr = (
            f"bigint(rint((_votes.values[1] - _votes.values[0]) * {VOTE_SCALE}))"
        )
        return (
            scored_df.withColumn("_votes", unwrap_udt("_votes"))
            .withColumn(output_col, F.expr(margin_expr))
            .drop("_votes")
        )


@dataclass(frozen=True)
class Ensemble:
    """A fitted model. Each entry in ``blocks`` is either an in-memory block or a path that is loaded on demand."""

    kind: str
    predictors: list[str]
    n_trees: int
    blocks: list[TreeBlock | str]

    def each_block(self, spark: SparkSession) -> Iterator[TreeBlock]:
        return (
            TreeBlock.load(spark, self.kind, block) if isinstance(block, str) else block
            for block in self.blocks
        )


def _with_partial_margins(
    df: DataFrame, block: TreeBlock, bounds: Sequence[int], approximate: bool
) -> DataFrame:
    """Add a ``_lead<end>`` margin column for each range of trees between consecutive ``bounds``."""
    if (
        block.kind == FOREST_MODEL
        and estimate_size_bytes(df) >= BATCH_VOTE_THRESHOLD_BYTES
    ):
        values = (
            col(VALUES_COL)
            if VALUES_COL in df.columns
            else vector_to_array(col(FEATURES_COL))
        )
        scored_df = df.withColumn(
            "_parts", voting.vote_margins(block.flat, values, bounds, approximate)
        )
        margin_exprs = {
            f"_lead{end}": f"bigint(rint(_parts[{i}] * {VOTE_SCALE}))"
            for i, end in enumerate(bounds[1:])
        }
        return scored_df.withColumns(
            {name: F.expr(expr) for name, expr in margin_exprs.items()}
        ).drop("_parts")
    for start, end in pairwise(bounds):
        df = block.part(start, end).with_lead(df, f"_lead{end}")
    return df


def _with_block_margins(
    df: DataFrame,
    block: TreeBlock,
    tree_offset: int,
    sizes: Sequence[int],
    approximate: bool = False,
) -> DataFrame:
    """Add the block's contribution to the margin for each ensemble size, evaluating each tree only once."""
    n_trees = block.n_trees
    cutoffs = [min(max(size - tree_offset, 0), n_trees) for size in sizes]
    bounds = sorted({0, *cutoffs})
    scored_df = _with_partial_margins(df, block, bounds, approximate)
    sum_exprs = [
        " + ".join(["0L", *[f"_lead{end}" for end in bounds[1:] if end <= cutoff]])
        for cutoff in cutoffs
    ]
    return scored_df.withColumn(
        MARGINS_COL, F.expr(f"array({', '.join(sum_exprs)})")
    ).drop(*[f"_lead{end}" for end in bounds[1:]])


def with_margins(
    df: DataFrame,
    blocks: Iterable[TreeBlock],
    sizes: Sequence[int],
    signs_only: bool = False,
) -> DataFrame:
    """Add ``MARGINS_COL``, an array with the vote margin of the first n trees for each n in ``sizes``.

    ``df`` must contain ``FEATURES_COL``. If one block holds all the trees, this is a simple projection. Otherwise
    blocks are scored sequentially: each writes its votes and is released before the next is requested. In that case
    the input is materialized first, unless it already has a ``ROW_ID_COL``, which must be unique and stable across scans.

    With ``signs_only``, margins may be rounded for speed, but their signs are always exact.
    """
    blocks = iter(blocks)
    block = next(blocks)
    if block.n_trees >= max(sizes):
        return _with_block_margins(df, block, 0, sizes, signs_only)

    spark = df.sparkSession
    n_trees = 0
    indexed_df = df
    if ROW_ID_COL not in df.columns:
        df = df.drop(VALUES_COL)
        indexed_df = materialize(
            df.withColumn(ROW_ID_COL, monotonically_increasing_id())
        )
    votes_dir = f"{create_scratch_dir(spark)}/votes"
    while block is not None:
        _with_block_margins(indexed_df, block, n_trees, sizes).select(
            ROW_ID_COL, MARGINS_COL
        ).write.mode("append").parquet(votes_dir)
        n_trees += block.n_trees
        del block
        block = next(blocks) if n_trees < max(sizes) else None
    votes_df = spark.read.schema(
        f"{ROW_ID_COL} bigint, {MARGINS_COL} array<bigint>"
    ).parquet(votes_dir)
    total_margins = array(
        *[F.sum(col(MARGINS_COL)[i]) for i in range(len(sizes))]
    ).alias(MARGINS_COL)
    return indexed_df.join(
        votes_df.groupBy(ROW_ID_COL).agg(total_margins), ROW_ID_COL
    ).select(*df.columns, MARGINS_COL)
