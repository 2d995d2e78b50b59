"""Intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.tables import fresh_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a new folder under `spark.checkpoint.dir`, and read from there.

    What is costly or depends on row order is computed once, and later stages
    find it on shared storage when an executor is lost.
    """
    path = fresh_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; unlike `lower`, other letters stay."""
    return F.translate(text, UPPER, UPPER.lower())


def in_small_parts(texts: pd.Series, compute: Callable[[list[str | None]], np.ndarray], size: int = 256) -> pd.Series:
    """`compute` over a batch of texts, a few at a time, as what it needs for a whole batch may be large."""
    return pd.Series(np.concatenate([compute(texts.iloc[i:i + size].tolist()) for i in range(0, max(1, len(texts)), size)]))
