"""Test that licence detection tolerates cosmetic differences but rejects substantive changes."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections.abc import Iterator
from itertools import dropwhile, pairwise, takewhile
from pathlib import Path

import pytest

from firstdose.llm import queries
from firstdose.llm.licence_texts import ALL_RIGHTS_RESERVED, known_digests, known_texts
from firstdose.llm.licences import (
    EQUIVALENT_SPELLINGS,
    MAX_HOLDER_WORDS,
    PROSE_WORDS,
    canonical_digest,
    known_licences,
    scan_licences,
)
from firstdose.sources import workspace
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_tables_equal

SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Artistic-1.0-Perl": "Artistic",
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "MPL-2.0": "MPL-2.0",
}


def full_text(licence: str) -> str:
    texts = (
        record["text"]
        for record in known_texts()
        if record["licence"] == licence and len(record["text"]) > 600
    )
    return min(texts, key=len)


def strip_copyright_notices(tokens: list[str]) -> Iterator[str]:
    """Remove notices such as "copyright (c) 2020, 2021 some name ltd." from lowercase tokens."""
    while tokens:
        if (
            tokens[0] == "copyright"
            and tokens[1:2]
            and re.fullmatch(r"\(c\)|©|\d{4},?", tokens[1])
        ):
            tokens = list(
                dropwhile(lambda token: re.fullmatch(r"\d{4},?", token), tokens[2:])
            )
            holder_tokens = list(
                takewhile(lambda token: token.strip(".,:;") not in PROSE_WORDS, tokens)
            )
            holder_length = next(
                (n for n, token in enumerate(holder_tokens, 1) if token.endswith(".")),
                len(holder_tokens),
            )
            tokens = (
                tokens[holder_length:] if holder_length <= MAX_HOLDER_WORDS else tokens
            )
        else:
            yield tokens.pop(0)


def plain_digest(text: str) -> str:
    """Compute the reference digest of the canonical form. It is token-based, so line breaks have no effect."""
    tokens = list(strip_copyright_notices(split_words(text.lower())))
    is_list_marker = re.compile(r"\(?(\d\d?|[a-h])[.)]").fullmatch
    content_tokens = (
        token
        for previous, token in pairwise(["x", *tokens])
        if not (previous[-1] in ".:;" and is_list_marker(token))
    )
    normalized = " ".join(content_tokens).replace("&", " and ")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        normalized = re.sub(f"(?<![a-z]){variant}", standard, normalized)
    canonical = " ".join("".join(c if c.isalnum() else " " for c in normalized).split())
    for prefix, suffix in (
        ("name of", "nor the names"),
        ("provided by", "as is"),
        ("event shall", "be liable"),
    ):
        canonical = re.sub(
            rf"{prefix} (\S+ ){{1,12}}?{suffix}", f"{prefix} {suffix}", canonical
        )
    return hashlib.sha256(canonical.encode()).hexdigest()


@pytest.fixture(scope="module")
def cases() -> list[tuple]:
    """Cases of (text, whole-text licence, detected licences, terms). Copyright holder names are fictional."""
    mit = full_text("MIT")
    bsd = full_text("BSD-3-Clause")
    commented_mit = (
        "/*\r\n * (C) 2019 Pat Sample\r\n"
        + "".join(f" * {line}\r\n" for line in textwrap.wrap(mit, 50))
        + " */"
    )
    respelled_mit = (
        mit.replace("sublicense", "sub-license")
        .replace("HOLDERS", "owners")
        .replace('"', "”")
    )
    bulleted_bsd = (
        bsd.replace("\n1.", "\n *").replace("\n2.", "\n *").replace("\n3.", "\n *")
    )
    one_line_mit = f"Copyright (c) 2020 Sample Ltd. {' '.join(mit.split())}"
    expected_mit = ("MIT", ["MIT"], "permissive")
    custom_holder_bsd = f"Copyright (c) The Regents of the University of Sampleton.\n{bsd.replace('copyright holder', 'School')}"
    return [
        (
            f"The MIT Licence\n\nCopyright © 2024 Sample Ltd\n\n{respelled_mit.upper()}",
            "MIT",
            ["MIT"],
            "permissive",
        ),
        (commented_mit, "MIT", ["MIT"], "permissive"),
        (
            f"Copyright 2001 Sample Inc. All rights reserved.\n{bulleted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (full_text("BSD-2-Clause"), "BSD-2-Clause", ["BSD-2-Clause"], "permissive"),
        (mit.replace("free of charge", "for a fee"), None, [], None),
        (
            f"{generate_text(1, 5000)}\n\n{full_text('ISC')}\n\n{generate_text(2, 30)}",
            None,
            ["ISC"],
            "permissive",
        ),
        (
            "# SPDX-License-Identifier: GPL-3.0\n// Released under the MIT licence",
            None,
            ["GPL-3.0", "MIT"],
            "copyleft",
        ),
        (
            f"{generate_text(3, 40)}\n© 2020 Sample Press. All Rights Reserved",
            None,
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        ("Licensed under a GPL-3.0 licence.", "GPL-3.0", ["GPL-3.0"], "copyleft"),
        (
            "/* SPDX-License-Identifier: GPL-2.0-only */\nint main;",
            None,
            ["GPL-2.0"],
            "copyleft",
        ),
        (
            "# SPDX-License-Identifier: LGPL-2.1-or-later",
            "LGPL-2.1",
            ["LGPL-2.1"],
            "copyleft",
        ),
        ("It is not released under the MIT License.", None, [], None),
        ("Copyright 2020 Pat Sample", None, [], None),
        (one_line_mit, "MIT", ["MIT"], "permissive"),
        (textwrap.fill(one_line_mit, 72), "MIT", ["MIT"], "permissive"),
        (
            f"Copyright 2019-21 P. Sample <me@example.com>\n© 2022 Sample, Inc. and others\nMIT License\n{mit}",
            *expected_mit,
        ),
        (
            "Copyright 2020 Sample Ltd. Licensed under the GPLv3.",
            "GPL-3.0",
            ["GPL-3.0"],
            "copyleft",
        ),
        (
            f"Copyright 2020 Sample Ltd. Commercial use is forbidden.\n{mit}",
            None,
            *expected_mit[1:],
        ),
        (f"Copyright 2020 Sample Ltd\nEvaluation only\n{mit}", None, *expected_mit[1:]),
        (
            custom_holder_bsd.replace("THE COPYRIGHT HOLDER", "THE REGENT"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (
            textwrap.indent(bsd.replace(".\n", ".\n\n"), "// ") + "int main;",
            None,
            ["BSD-3-Clause"],
            "permissive",
        ),
        (
            "SPDX-License-Identifier: MIT OR Apache-2.0",
            None,
            ["Apache-2.0", "MIT"],
            "permissive",
        ),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later WITH X-note) AND ISC",
            None,
            ["GPL-2.0", "ISC"],
            "copyleft",
        ),
    ]


def test_detects_licences_with_and_without_broadcast(spark, cases, monkeypatch):
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    scanned_df = scan_licences(docs)
    assert [row[2:] for row in sorted(scanned_df.collect())] == [
        case[1:] for case in cases
    ]
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    assert sorted(scan_licences(docs).collect()) == sorted(scanned_df.collect())


def test_query_digests_match_reference_regardless_of_line_breaks(
    spark, sample, tmp_path
):
    # Copyright holder names are fictional.
    notices = (
        "",
        "Copyright (c) 2020 Sample Ltd.",
        "COPYRIGHT 1999, 2004 Pat Sample",
        "Copyright © 2020 Pat. No use.",
    )
    bodies = [
        *map(full_text, ("MIT", "ISC", "BSD-3-Clause")),
        generate_text(1, 60),
        generate_text(2, 60),
        "R&D: a) non-free licence",
    ]
    texts = [f"{notice} {body}" for notice in notices for body in bodies] * 4 + [
        row["text"] for row in read_rows(sample)
    ]
    rng, separators = random.Random(1), [
        " ",
        " ",
        "\n",
        "\r\n",
        "\n\n",
        "\n * ",
        "\n# ",
    ]
    rewrapped_texts = [
        "".join(word + rng.choice(separators) for word in split_words(text))
        for text in texts
    ]
    documents(spark, list(enumerate(rewrapped_texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = sorted(queries.licence_scan(spark, str(tmp_path)).collect())
    assert [row.digest for row in results] == list(map(plain_digest, texts))
    assert len({row.digest for row in results[len(bodies) : 2 * len(bodies)]}) == len(
        bodies
    )


def test_known_licences_have_unique_digests(spark):
    licences_df = known_licences(spark)
    computed_digests_df = licences_df.where("digest IS NULL").select(
        canonical_digest("text").alias("digest"), "licence"
    )
    digests_df = computed_digests_df.union(
        licences_df.where("digest IS NOT NULL").select("digest", "licence")
    ).distinct()
    assert digests_df.groupBy("digest").count().where("count > 1").isEmpty()


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(),
    reason="this system does not ship the licences' texts",
)
def test_long_licences_match_unless_wording_changes(spark):
    cases = []
    for licence in sorted({record["licence"] for record in known_digests()}):
        text = (
            SYSTEM_LICENCE_DIR / FILE_NAMES.get(licence, licence.removesuffix(".0"))
        ).read_text()
        terms_only = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        # The copyright holder name is fictional.
        with_holder = text.replace(
            "[yyyy] [name of copyright owner]", "2024 Sample Ltd"
        ).replace("http:", "https:")
        commented = textwrap.indent(with_holder.upper(), "# ").replace("\n", "\r\n")
        cases += [
            (text, licence),
            (terms_only, licence),
            (commented, licence),
            (text.replace(" not ", " ", 1), None),
        ]
        cases.append((" ".join(text.split()), licence))
    results = sorted(
        scan_licences(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        ).collect()
    )
    assert [row.licence for row in results] == [licence for _, licence in cases]
    assert {row.digest for row in results if row.licence} == {
        record["digest"] for record in known_digests()
    }
    extra_texts = [
        (SYSTEM_LICENCE_DIR / "BSD").read_text(),
        generate_text(1, 9)
        + (SYSTEM_LICENCE_DIR / "GPL-3").read_text()
        + generate_text(2, 9),
    ]
    extra_results = sorted(
        scan_licences(documents(spark, list(enumerate(extra_texts)))).collect()
    )
    assert [(row.licence, row.licences) for row in extra_results] == [
        ("BSD-3-Clause", ["BSD-3-Clause"]),
        (None, ["GPL-3.0"]),
    ]


def test_custom_licences_accept_digests_instead_of_texts(spark, odd):
    digest = odd.where("doc_id = 1").select(canonical_digest("text")).first()[0]
    rows = [("House", "permissive", digest.upper()), ("Null", "permissive", None)]
    scanned_df = scan_licences(
        odd,
        create_small_dataframe(
            spark, rows, "licence string, terms string, digest string"
        ),
    )
    assert {
        row.doc_id: row.licence for row in scanned_df.collect() if row.licences
    } == {1: "House", 9: "House"}


def test_matches_custom_licences_and_ignores_empty_entries(spark, odd):
    rows = [
        ("House", "ask first", generate_text(1, 200).upper()),
        ("Blank", "permissive", "?!"),
        ("Null", None, None),
    ]
    scanned_df = scan_licences(
        odd,
        create_small_dataframe(
            spark, rows, "licence string, terms string, text string"
        ),
    )
    assert {row.doc_id: row.terms for row in scanned_df.collect() if row.licences} == {
        1: "ask first",
        9: "ask first",
    }
    expected_df = odd.select(
        "doc_id", canonical_digest("text").alias("digest")
    ).distinct()
    assert assert_tables_equal(
        scanned_df.select("doc_id", "digest"), expected_df
    ) == len(set(make_edge_case_rows()))


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licences(no_documents).count() == 0


def test_query_detects_notices_without_false_positives(spark, larger_sample):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: sorted(
            {notices[line] for line in row["text"].split("\n") if line in notices}
        )
        for row in read_rows(larger_sample)
    }
    assert {
        row.doc_id: row.licences
        for row in queries.licence_scan(spark, larger_sample).collect()
    } == expected
    assert any(expected.values())
