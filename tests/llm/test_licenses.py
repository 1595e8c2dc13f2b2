from __future__ import annotations

import textwrap

import pytest

from tests.llm.corpora import documents, prose, fetch_sql_rows
from tests.support import assert_same_rows, get_query_plan
from wardflow.llm import licenses, queries
from wardflow.llm.license_texts import TEMPLATES, LicenseTemplate

SCANNER = licenses.LicenseScanner(TEMPLATES, licenses.LICENSE_KEYWORD_PATTERN)
MIT = TEMPLATES[0].text


def scan_verdicts(text):
    return [
        (match.license, match.verdict, match.added_words)
        for match in SCANNER.scan(text)
    ]


def test_license_notices_detects_every_license_in_corpus(spark, sample_dir):
    expected_sql = """
        SELECT doc_id, license FROM documents LEFT JOIN (VALUES
          ('MIT', 'mit license'), ('Apache-2.0', 'apache license'), ('GPL-3.0', 'gnu general'),
          ('CC-BY-NC-4.0', 'cc by-nc'), ('LicenseRef-Reserved', 'all rights reserved')
        ) AS named(license, words) ON contains(lower(text), words)
    """
    result_df = queries.license_notices(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "license").distinct(),
        fetch_sql_rows(sample_dir, expected_sql),
    )


@pytest.mark.parametrize("seed", range(5))
def test_detects_every_template_inside_block_comment(seed):
    for i, template in enumerate(TEMPLATES):
        prefix = prose(100 * seed + i, 30 * seed)
        suffix = prose(i, 25 * seed)
        notice = "\n * ".join(
            textwrap.wrap(template.text.upper(), 50, break_on_hyphens=False)
        )
        text = f"{prefix}\n/* {notice} */\n{suffix}"
        (match,) = SCANNER.scan(text)
        assert (match.license, match.verdict) == (template.license, "exact")
        assert (
            text[match.start : match.end] == notice.rstrip(".")
            and match.saved_bytes > 0
        )


# Synthetic license notices.
@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("Released under the MIT License.", ("MIT", "exact", "")),
        (
            "Copyright 2020 Nobody. All rights reserved.",
            ("LicenseRef-Reserved", "exact", ""),
        ),
        ("Licensed under CC BY-NC 4.0.", ("CC-BY-NC-4.0", "exact", "")),
        ("Shared under CC BY 4.0.", ("CC-BY-4.0", "exact", "")),
        (
            "Licensed under the Apache License, Version 2.0.",
            ("Apache-2.0", "exact", ""),
        ),
        ("Under the GNU General Public License, version 3.", ("GPL-3.0", "exact", "")),
        (
            "Offered under the terms of the MIT Licence.",
            ("MIT", "reworded", "the terms of"),
        ),
    ],
)
def test_detects_one_line_notice_regardless_of_preceding_text(line, expected):
    failing_seeds = [
        n
        for n in range(2000)
        if scan_verdicts(f"{prose(n, 20 + n % 150)}\n{line}") != [expected]
    ]
    assert failing_seeds == []


# Synthetic license notices, some with deliberately altered terms.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Offered under the terms of the MIT Licence.",
            [("MIT", "reworded", "the terms of")],
        ),
        ("Under the GNU General Public License v2.", [("GPL-2.0", "exact", "")]),
        (
            "Under the GNU Lesser General Public License, version 3",
            [("LGPL-3.0", "exact", "")],
        ),
        ("This is not licensed under the MIT License.", [("MIT", "altered", "not")]),
        (
            MIT.replace("hereby granted", "hereby not granted"),
            [("MIT", "altered", "not")],
        ),
        (
            "This is not, in any way,\nreleased under the MIT License",
            [("MIT", "altered", "not")],
        ),
        ("It is not done. Released under the MIT License", [("MIT", "exact", "")]),
        ("Work not done\n * Released under the MIT License", [("MIT", "exact", "")]),
        (MIT[: len(MIT) * 85 // 100], [("MIT", "altered", "")]),
        (
            "SPDX-License-Identifier: GPL-3.0-or-later",
            [("GPL-3.0-or-later", "exact", "")],
        ),
        ("SPDX-License-Identifier: LGPL-2.1-only", [("LGPL-2.1-only", "exact", "")]),
        ("Under the Apache License, Version 9.", []),
        ("She lost her driving license and asked for permission.", []),
        (
            "Text under CC BY-SA 4.0, code under the ISC License.",
            [("CC-BY-SA-4.0", "exact", ""), ("ISC", "exact", "")],
        ),
    ],
)
def test_distinguishes_similar_templates_by_wording(text, expected):
    assert scan_verdicts(text) == expected


def generate_notice_variants():
    """Yield texts containing each template unchanged, with a word deleted and with one inserted."""
    for i, template in enumerate(TEMPLATES):
        words = template.text.split()
        for seed, position in enumerate(range(1, len(words), 1 + len(words) // 5)):
            for replacement in ([words[position]], [], ["quite", words[position]]):
                notice = " ".join(
                    [*words[:position], *replacement, *words[position + 1 :]]
                )
                yield f"{prose(100 * seed + i, 9 * seed)}\n{notice}\n{prose(i, 5 * seed)}"


def test_ranked_scan_matches_exhaustive_scan_and_depends_on_order():
    class ExhaustiveScanner(licenses.LicenseScanner):
        def _confirmed(self, candidates, position):
            for candidate in candidates:
                yield from super()._confirmed([candidate], position)

    class ReverseRankedScanner(licenses.LicenseScanner):
        def _ranked(self, words, keyword):
            return super()._ranked(words, keyword)[::-1]

    texts = list(generate_notice_variants())
    expected = list(
        map(ExhaustiveScanner(TEMPLATES, licenses.LICENSE_KEYWORD_PATTERN).scan, texts)
    )
    assert list(map(SCANNER.scan, texts)) == expected
    bsd3_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    (misclassified,) = ReverseRankedScanner(
        TEMPLATES, licenses.LICENSE_KEYWORD_PATTERN
    ).scan(bsd3_text)
    assert misclassified.license == "BSD-2-Clause"


def test_reports_consecutive_notices_separately():
    assert scan_verdicts(f"{MIT} All rights reserved. " * 12) == 12 * [
        ("MIT", "exact", ""),
        ("LicenseRef-Reserved", "exact", ""),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, MIT),
        (3, MIT),
        (None, MIT),
        (4, f"{prose(1, 400_000)} {MIT}"),
    ]
    result_df = licenses.scan_licenses(documents(spark, rows)).select(
        "doc_id", "license"
    )
    assert_same_rows(
        result_df, [(doc_id, text and "MIT" or None) for doc_id, text in rows]
    )
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_license_keyword():
    with pytest.raises(ValueError, match="cue"):
        licenses.LicenseScanner(
            [LicenseTemplate("Own", "Do as you please.")],
            licenses.LICENSE_KEYWORD_PATTERN,
        )
