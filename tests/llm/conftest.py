"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case documents: nulls in every column, duplicate rows, and empty, short and very long texts."""
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])
