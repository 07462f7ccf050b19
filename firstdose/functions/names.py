"""Helpers for normalising drug names and building safe table, directory and column names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

Drugs = str | Sequence[str] | None
"""One drug, several drugs, or ``None`` for every drug."""

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNSAFE_CHAR_PATTERN = "[^A-Za-z0-9_]"
_MAX_SLUG_LENGTH = 40


def clean_name(name: Column | str) -> Column:
    """Lowercase and trim a drug name so that variants of the same name match."""
    return lower(btrim(name, lit(WHITE_SPACE)))


def to_drug_list(drugs: str | Sequence[str]) -> list[str]:
    """Convert one or more drug names to a deduplicated list."""
    return [drugs] if isinstance(drugs, str) else list(dict.fromkeys(drugs))


def is_one_of(name: Column, drugs: Drugs) -> Column:
    """Check whether a name exactly matches one of ``drugs``, including case and whitespace."""
    return lit(True) if drugs is None else name.isin(to_drug_list(drugs))


def cohort_view_name(drug: str) -> str:
    """Return the SQL view name for a drug's baseline cohort."""
    return re.sub(_UNSAFE_CHAR_PATTERN, "_", drug) + "_base_visit"


def folder_name(drug: str) -> str:
    """Build a drug's directory name from a readable slug and a hash of the full name.

    The raw name is unsafe because it may be empty, exceed the directory name length limit, or differ
    from another name only by case.
    """
    return f"{re.sub(_UNSAFE_CHAR_PATTERN, '_', drug)[:_MAX_SLUG_LENGTH]}-{md5(drug.encode(), usedforsecurity=False).hexdigest()}"


def quoted(column_name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + column_name.replace("`", "``") + "`"
