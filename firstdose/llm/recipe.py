"""Operator settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from firstdose.functions.digests import sum_of_hashes
from firstdose.llm.corpus import read_table
from firstdose.llm.rules import is_held_out

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 0

COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

QUALITY_THRESHOLD = 0.3

ENCODING_TOKENIZER = "byte_bpe_50k.json"

MIN_TERM_DOCUMENTS = 10
NUM_DISTINCTIVE_TERMS = 10

PSEUDONYM_KEY_SETTING = "spark.firstdose.pseudonyms.secret"


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's labels, excluding those held out for model evaluation."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def pseudonym_key(docs: DataFrame) -> str:
    """Return the pseudonymisation key from the session config, or warn and derive one from the corpus.

    The fallback key is a digest of all the texts, so it costs a scan and only someone with the full corpus can
    reproduce it. It is stable across reruns, but its pseudonyms cannot be linked to those of another corpus.
    """
    if key := docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so the pseudonyms hold for this corpus only",
        stacklevel=2,
    )
    hashes = (xxhash64(lit(seed), "text") for seed in range(4))
    return " ".join(map(str, docs.agg(*map(sum_of_hashes, hashes)).first()))
