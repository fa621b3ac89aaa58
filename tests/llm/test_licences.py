"""Tests for detecting full and partial licence notices in synthetic documents."""

import pyarrow.parquet as pq
import pytest

from labloom.llm import licence_rules, queries
from labloom.llm.licences import RuleBook, scan_licences
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    uses_python_udf,
)
from tests.support import rows_of

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must\n *    retain the above copyright notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name may not be used to endorse or promote products derived from this
 *    software without specific prior written permission.\n"""
GNU = """# You can redistribute it under the terms of the GNU {}General Public License as published
# by the Free Software Foundation; either version {} of the License, or (at your option) any later
# version. It comes WITHOUT ANY WARRANTY. See the GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""

CASES = [
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("RELEASED  UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("A Creative Commons Attribution-ShareAlike 3.0 work", ["CC-BY-SA"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GNU.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("License: GPLv2+\nLicense: MIT", ["GPL-2.0-or-later", "MIT"], "copyleft"),
    ("Subject to the Mozilla Public License, v. 2.0. Enjoy.", ["MPL-2.0"], "copyleft"),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        "All rights reserved.\n"
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "none"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + "Then the cat sat down.\n" + BSD_BINARY_CLAUSE,
        [],
        "none",
    ),
    ("All rights reserved. All rights reserved.", ["All-Rights-Reserved"], "reserved"),
    (
        "This is not licensed under the MIT License but under CC0.",
        ["CC0-1.0"],
        "public_domain",
    ),
    ("Licensed under the Teapot Terms.", [], "unknown"),
    ("They studied at MIT and flew an Apache 2.0 miles, right?", [], "none"),
]


def test_detects_licences_by_ordered_sentence_match(frame):
    result_df = scan_licences(
        frame(DOC_SCHEMA, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    rows = collect_by_id(result_df)
    assert [
        (row.text, row.licences, row.terms) for _, row in sorted(rows.items())
    ] == CASES
    assert rows[6].sentence_ids == ["gpl_2", "or_later", "no_warranty", "gnu_pointer"]
    assert not uses_python_udf(result_df)


def test_rules_reference_known_sentences_and_terms():
    for _, terms, sentences in licence_rules.RULES:
        assert terms in licence_rules.PRECEDENCE
        assert set(sentences.split()) <= set(licence_rules.SENTENCE_PATTERNS)


def test_supports_custom_rules(frame):
    rules = [("Teapot", "open", "brew share")]
    rule_book = RuleBook(
        {"brew": "brew tea", "share": "share tea"}, rules, ["tea"], ["open"]
    )
    docs = frame(DOC_SCHEMA, [(1, "Brew tea. Share tea!"), (2, "Share tea. Brew tea.")])
    assert rows_of(scan_licences(docs, rule_book), "doc_id", "licences") == [
        (1, ["Teapot"]),
        (2, []),
    ]


def test_handles_edge_cases_duplicate_rows_and_notice_at_end_of_long_text(frame):
    long_text = (
        ". ".join(generate_text(seed, 9) for seed in range(20_000))
        + "\nReleased under the MIT License."
    )
    rows = [(None, text, 1) for text in EDGE_CASE_TEXTS] + [(1, long_text, 1)] * 2
    actual = rows_of(
        scan_licences(frame(f"{DOC_SCHEMA}, terms int", rows)),
        "doc_id",
        "licences",
        "terms",
    )
    assert (
        actual
        == [(None, [], "none")] * len(EDGE_CASE_TEXTS)
        + [(1, ["MIT"], "permissive")] * 2
    )
    assert rows_of(scan_licences(frame(DOC_SCHEMA, []))) == []


@pytest.mark.result_of(queries.licences, "medium")
def test_detects_licence_notices_in_corpus(result, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    rows = result.to_pandas().merge(docs, on="doc_id")
    has_notice = rows.text.str.contains(
        "Apache License|MIT License|CC BY|Public License|rights reserved"
    )
    assert has_notice.any() and (has_notice == (rows.licences.map(len) > 0)).all()
