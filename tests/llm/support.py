"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from firstdose.sources.workspace import materialize, create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "row_key",
    "row_no",
    "size",
    "counts",
    "fingerprint",
    "result",
    "terms",
    "offset",
    "length",
    "kept",
    "quality",
    "lines",
    "n_rows",
    "n_bytes",
    "place",
    "section",
    "_range",
    "_slice",
    "with.dot",
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences deterministically from the seed."""
    rng = random.Random(seed)
    syllables = (
        "an",
        "ber",
        "chi",
        "dö",
        "el",
        "fra",
        "gu",
        "is",
        "ké",
        "lo",
        "mun",
        "nat",
        "or",
        "pre",
        "ta",
        "vi",
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows that cover edge cases."""
    return [
        (1, generate_text(1, 200), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\n\x0b", "books"),
        (5, "One", "books"),
        (6, "Two WÖRDS", "Zines"),
        (7, generate_text(7, 40_000), "books"),
        (8, generate_text(8, 90), None),
        (8, generate_text(8, 90), None),
        (9, generate_text(1, 200), "web"),
        (
            -10,
            "no break 中文 \U0001f9ee <|endoftext|> <s> \x00 a\r\nb  \n\n  c " * 12,
            "émigré",
        ),
        (None, generate_text(11, 70), "web"),
        (
            2**40,
            "la la la la\nla la la la\n\n#1 <b> $5 | 50%\n" + generate_text(12, 60),
            "",
        ),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Materialize a multi-file table with the document columns plus ``CONFLICTING_COLUMN_NAMES``."""
    df = create_small_dataframe(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return materialize(
        df.withColumns(
            metadata_columns | {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        ).repartition(3)
    )


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
