"""Parallel I/O for labelled tables in Stata's ``.dta`` format. Reads releases 113 to 119 and writes release 118."""

from firstdose.sources.stata.header import StataError
from firstdose.sources.stata.source import StataSource, tag_column
from firstdose.sources.stata.tables import (
    count_tags,
    read_stata,
    stata_files,
    write_stata,
)

__all__ = [
    "StataError",
    "StataSource",
    "count_tags",
    "read_stata",
    "stata_files",
    "tag_column",
    "write_stata",
]
