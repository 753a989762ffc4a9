"""Quantile binning for the tree models, and training data pre-aggregated by grid cell.

A tree that splits on bins gives all rows in a grid cell the same prediction, so under squared error
boosting only needs each cell's row count and mean target. Aggregating once avoids the 300 full
scans that 100 boosted trees would require, and yields exact error metrics for any tree model.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import weighted_mean
from placewise.models.linear import Scaler
from placewise.operators.quantiles import with_cumulative_share
from placewise.operators.ranking import get_top_n
from placewise.workspace import materialize

BINS = 32

# Number of extra bin edges placed in each feature's widest gaps, so trees can isolate outliers.
GAP_EDGES = 4

_CELLS_PER_TASK = 16_384
_MAX_ROWS_PER_TASK = 250_000
_COPIES_PER_PART = 4096


def _reduce_precision(value: Column | str) -> Column:
    """Round off the last three digits of a double, which in a mean depend on row order."""
    return F.format_string("%.12e", value).cast("double")


@dataclass(frozen=True)
class FeatureBins:
    """A feature scaler and each feature's bin edges, expressed as z-scores."""

    scaler: Scaler
    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, scaler: Scaler) -> FeatureBins:
        """Compute bin edges at exact quantiles, using the midpoints between adjacent values.

        Each value is weighted by the square root of its count, so a hot value does not use up the bins.
        """
        unpivoted_df = train_df.unpivot([], list(scaler.features), "feature", "value")
        value_counts = unpivoted_df.groupBy("feature", "value").count()
        value_counts = value_counts.groupBy(
            "feature", _reduce_precision("value").alias("value")
        )
        weighted_df = value_counts.agg(F.ceil(F.sqrt(F.sum("count"))).alias("weight"))

        edge = F.expr("value / 2 + next_value / 2")
        is_bin_boundary = F.expr(
            f"floor(share_through * {BINS}) > floor(share_before * {BINS})"
        )
        gap = _reduce_precision(F.expr("next_value - value"))
        ranked_df = with_cumulative_share(
            weighted_df, "feature", "value", "weight"
        ).dropna()
        candidates_df = ranked_df.select(
            "feature",
            edge.alias("edge"),
            is_bin_boundary.alias("ends_bin"),
            gap.alias("gap"),
        )
        widest_gaps_df = get_top_n(
            candidates_df, "gap", ["edge"], GAP_EDGES, by=["feature"]
        )
        edge_rows = (
            candidates_df.filter("ends_bin")
            .unionByName(widest_gaps_df.drop("place_rank"))
            .collect()
        )
        edges = {name: set() for name in scaler.features}
        for row in edge_rows:
            index = scaler.features.index(row.feature)
            edges[row.feature].add(
                float((row.edge - scaler.mean[index]) * scaler.factors[index])
            )
        return cls(
            scaler, [sorted(feature_edges or {0.0}) for feature_edges in edges.values()]
        )

    @property
    def names(self) -> list[str]:
        """The names of the bin index columns."""
        return [f"{feature}_bin" for feature in self.scaler.features]

    def binned(self, df: DataFrame) -> DataFrame:
        """Add a bin index column for each feature."""
        z_scores = {
            f"{feature}_score": z_score
            for feature, z_score in self.scaler.scores().items()
        }
        splits = [[-math.inf, *edges, math.inf] for edges in self.edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(z_scores), outputCols=self.names
        )
        binned_df = bucketizer.transform(df.withColumns(z_scores)).drop(*z_scores)
        return binned_df.withColumns(
            {name: F.col(name).cast("int") for name in self.names}
        )

    def with_vector(self, binned_df: DataFrame) -> DataFrame:
        """Assemble the bin index columns into a ``features`` vector."""
        return binned_df.withColumn("features", array_to_vector(F.array(*self.names)))

    def locate(self, df: DataFrame) -> DataFrame:
        """Bin the raw features and add the bin indices as a ``features`` vector."""
        return self.with_vector(self.binned(df)).drop(*self.names)


class TrainingGrid:
    """Builds tree model training sets from rows that have a ``fold`` and are identified by ``keys``.

    MLlib seeds its resampling by partition and row position, so partitioning and sort order affect
    the model. Both are derived from the data alone to keep training deterministic.
    """

    def __init__(
        self, rows: DataFrame, bins: FeatureBins, target_col: str, keys: Sequence[str]
    ):
        self.bins = bins
        self._keys = list(keys)
        self._rows = bins.binned(rows).withColumn("label", F.col(target_col))
        self._cells = materialize(
            self._rows.groupBy("fold", *bins.names).agg(
                F.count("*").alias("weight"),
                F.var_pop("label").alias("variance"),
                F.avg("label").alias("label"),
            )
        )

    def cells(self, folds: Collection[int]) -> DataFrame:
        """Return ``features``, row count (``weight``), mean ``label`` and ``variance`` per fold and cell."""
        return self.bins.with_vector(self._cells.filter(F.col("fold").isin(*folds)))

    def cell_examples(self, folds: Collection[int], row_count: int) -> DataFrame:
        """Build one weighted training example per cell from the ``row_count`` rows in ``folds``."""
        bin_cols = self.bins.names
        label = _reduce_precision(weighted_mean("label", "weight"))
        grouped = self.cells(folds).groupBy(*bin_cols)
        aggregated_df = grouped.agg(
            F.sum("weight").alias("weight"), label.alias("label")
        )
        max_cells = min(
            row_count, math.prod(len(edges) + 1 for edges in self.bins.edges)
        )
        partitioned_df = aggregated_df.repartition(
            math.ceil(max_cells / _CELLS_PER_TASK), *bin_cols
        )
        return materialize(
            self.bins.with_vector(partitioned_df.sortWithinPartitions(*bin_cols))
        )

    def row_examples(self, folds: Collection[int], row_count: int) -> DataFrame:
        """Build one training example, with its own label, for each of the ``row_count`` rows in ``folds``.

        Exact duplicates are shuffled as counts, split into chunks to avoid partition skew.
        """
        group_cols = [*self._keys, *self.bins.names, "label"]
        chunks_df = (
            self._rows.filter(F.col("fold").isin(*folds))
            .groupBy(*group_cols)
            .count()
            .withColumn(
                "skipped",
                F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_PART}L))"),
            )
        )
        # Each task sends histograms for every node of every tree, so extra tasks add overhead.
        num_partitions = math.ceil(
            max(math.sqrt(row_count) / BINS, row_count / _MAX_ROWS_PER_TASK)
        )
        partitioned_df = chunks_df.repartition(num_partitions, *self._keys, "skipped")
        exploded_df = partitioned_df.sortWithinPartitions(
            *group_cols, "skipped"
        ).withColumn(
            "copy",
            F.expr(f"explode(sequence(1, least(count - skipped, {_COPIES_PER_PART})))"),
        )
        return materialize(
            self.bins.with_vector(exploded_df).select("features", "label")
        )
