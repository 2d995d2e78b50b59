"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame that is
written and read again as the next one's input. All but the last return the
columns of `docs`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import drop_contaminated
from hourcast.llm.packing import pack_texts
from hourcast.llm.personal_data import mask_personal_data
from hourcast.llm.queries import TOXIC_FROM
from hourcast.llm.simhash_dedup import drop_near_duplicates
from hourcast.llm.tables import read_table, written
from hourcast.llm.toxicity import toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels of the data folder, doesn't find toxic; those without words stay."""
    model = replace(train_toxicity(docs, read_table(spark, data_dir, "labels")), base_rate=0.0)
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
