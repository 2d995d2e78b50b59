"""The text operators over whole tables of a data folder, with their results as plain columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import find_leaks
from hourcast.llm.language_id import identify_languages
from hourcast.llm.license_scan import scan_licenses
from hourcast.llm.packing import pack_texts
from hourcast.llm.personal_data import KINDS, find_personal_data
from hourcast.llm.phrases import collocations
from hourcast.llm.quality_rules import judge_quality
from hourcast.llm.ranked_search import rank_texts
from hourcast.llm.simhash_dedup import near_duplicates
from hourcast.llm.suffix_dedup import remove_repeats
from hourcast.llm.tables import read_table
from hourcast.llm.toxicity import toxicity, train_toxicity
from hourcast.llm.url_filter import judge_urls

TOXIC_FROM = 0.3


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, with the counts behind the verdict."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), carried=("doc_id",), language_column="lang")
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality_probability")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    packed = pack_texts(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), F.col("text_tokens").alias("doc_tokens"), "sequence_id", "offset")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences documents name, and where."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the address rules allow."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return identify_languages(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items; documents without any have no row."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that saw no label of the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data: counts by kind, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, always, *_ in KINDS if always),
                        F.sha2(listed(F.filter("spans", lambda s: s["always"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together more often than chance."""
    return collocations(read_table(spark, data_dir, "documents"))
