"""A likely range of incidents for each hour instead of one number.

A quantile forest: every leaf keeps how often each count came up among its
training rows. The trees' leaves for an hour, mixed in equal shares, give the
counts to expect, and the range runs between two of their percentiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.joins import join_small
from hourcast.operators.model import LABEL, feature_array, forest_pipeline
from hourcast.schemas import FEATURES

TREES = 25
DEPTH = 10
LEAF_ROWS = 25
LOW, HIGH = 0.1, 0.9
#: A task sums about so many shares at a time.
SHARES_TOGETHER = 500_000


@dataclass
class RangeForest:
    model: PipelineModel
    trees: int
    leaves: DataFrame  # tree, leaf, and as arrays crime_count and share

    def ranges(self, rows: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
        """``rows`` with ``low`` and ``high``; rows with equal features get equal ranges.

        All nine features must be present. Each different feature row is
        looked up once, and its leaves are summed in the task that has it. The
        more different counts the leaves hold, the fewer rows a task gets.
        A leaf is one row, so there are few to join however many counts they hold.
        """
        keyed = rows.withColumn("_features", feature_array(rows))
        leaf_shares = self.leaves.agg(F.avg(F.size("share"))).first()[0] or 0
        tasks = 1 + int(rows.count() * self.trees * leaf_shares / SHARES_TOGETHER)
        different = keyed.select("_features", *FEATURES).repartition(tasks, "_features").dropDuplicates(["_features"])
        wanted = _leaves(self.model, different, "_features")
        expected = (join_small(wanted, self.leaves, ["tree", "leaf"], "inner", bound=self.leaves)
                    .select("_features", F.inline(F.arrays_zip(LABEL, "share")))
                    .groupBy("_features", LABEL).agg(F.sum("share").alias("share"))
                    .groupBy("_features").agg(F.array_sort(F.collect_list(F.struct(LABEL, "share"))).alias("counts")))
        found = expected.select("_features", self._percentile(low).alias("low"), self._percentile(high).alias("high"))
        return keyed.join(found, "_features").drop("_features")

    def _percentile(self, level: float) -> Column:
        """The least count that ``level`` of the expected counts don't exceed."""
        start = F.struct(F.lit(0.0).alias("share"), F.lit(None).cast("double").alias("count"))
        needed = level * self.trees - 1e-9

        def step(state: Column, entry: Column) -> Column:
            share = state["share"] + entry["share"]
            reached = F.when(share >= needed, entry[LABEL].cast("double"))
            return F.struct(share.alias("share"), F.coalesce(state["count"], reached).alias("count"))

        return F.aggregate("counts", start, step)["count"]


def _leaves(model: PipelineModel, rows: DataFrame, *columns: str) -> DataFrame:
    """The leaf of each tree that a row falls into."""
    return model.transform(rows).select(*columns, F.posexplode(vector_to_array("leaf")).alias("tree", "leaf"))


def fit_ranges(train: DataFrame, trees: int = TREES, depth: int = DEPTH, leaf_rows: int = LEAF_ROWS) -> RangeForest:
    """Fit the forest and count what its leaves hold; leaves have ``leaf_rows`` sampled rows at least."""
    pipeline = forest_pipeline(trees, depth)
    pipeline.getStages()[1].setMinInstancesPerNode(leaf_rows).setLeafCol("leaf")
    model = pipeline.fit(train)
    counts = _leaves(model, train, LABEL).groupBy("tree", "leaf", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    leaves = (counts.groupBy("tree", "leaf").agg(F.sum("rows").alias("all_rows"), F.collect_list(F.struct(LABEL, "rows")).alias("found"))
              .select("tree", "leaf", F.col(f"found.{LABEL}"), F.transform("found", lambda c: c["rows"] / F.col("all_rows")).alias("share")))
    return RangeForest(model, trees, leaves.checkpoint(eager=True))
