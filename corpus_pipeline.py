"""Pipeline from raw documents to training sequences: filter, deduplicate, pseudonymise, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, including extra columns with arbitrary names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdose.llm import recipe
from firstdose.llm.corpus import read_table
from firstdose.llm.decision_list import DecisionList
from firstdose.llm.mixing import plan_mix
from firstdose.llm.pseudonyms import pseudonymise
from firstdose.llm.queries import pack_with_checksums
from firstdose.llm.simhash import drop_near_duplicates
from firstdose.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the base rules and a decision list trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return DecisionList.learn(docs, recipe.training_labels(spark, sf_dir)).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null, empty and other texts with no words are treated as one group.
    """
    return drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, keeping all rows including duplicates. Null and PII-free texts are unchanged."""
    return pseudonymise(docs, recipe.pseudonym_key(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and interleave whole documents to match the source weights. Drop those with no words."""
    return plan_mix(
        docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS
    ).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training sequence segments, preserving their stored order and any duplicates.

    A null or empty text is packed as just the end-of-document token id.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
