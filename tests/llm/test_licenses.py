import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.licenses import TokenAutomaton, scan_licenses
from topupwatch.llm.queries import license_labels

LICENSE_NAME_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The copyright holder is fictional.
BSD_LICENSE_TEXT = """/* Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 *  - Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 *  - Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 *  - Neither the name of Müller & Daughters Ltd. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written
 *    permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" */"""


def brute_force_license_names(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for name, label in LICENSE_NAME_LABELS.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_license_names_detected(spark, data_dir):
    texts = read_sample_column(data_dir, "documents", "text")
    rows = collect_by_id(license_labels(spark, data_dir))
    assert {n: row[1:6] for n, row in rows.items()} == {
        n: brute_force_license_names(text) for n, text in texts.items()
    }
    for row in rows.values():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    return {label for row in rows.values() for label in row.labels.split(",")}


def test_sample_matches_brute_force_and_detects_license_variants(spark, sample_dir):
    assert assert_license_names_detected(spark, sample_dir) >= {
        "apache-2.0",
        "gpl-3.0",
        "cc-by-nc",
    }


def test_handles_edge_case_and_long_texts(spark, tmp_path):
    word_boundary_cases = [
        "cc cc by CC_BY cc\nby",
        "émit license, submit license; MIT licensed",
        "cc by",
    ]
    texts = [*EDGE_CASE_TEXTS, *word_boundary_cases, f"{prose(1, 200_000)} MIT License"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert assert_license_names_detected(spark, str(tmp_path)) == {"", "cc-by", "mit"}


def test_required_license_text_must_match_exactly(spark):
    altered_text = BSD_LICENSE_TEXT.replace("are\n * permitted", "are not permitted")
    two_clause_text = re.sub(
        r"Neither.*permission\.", "", BSD_LICENSE_TEXT, flags=re.DOTALL
    )
    rows = collect_by_id(
        scan_licenses(
            documents(spark, [BSD_LICENSE_TEXT, altered_text, two_clause_text])
        )
    )
    assert [rows[n].labels for n in range(3)] == [
        ["bsd-3-clause"],
        [],
        ["bsd-2-clause"],
    ]
    (match,) = rows[0].matches
    assert (
        BSD_LICENSE_TEXT[: match.start],
        BSD_LICENSE_TEXT[match.stop :],
        rows[0].score,
    ) == ("/* ", '" */', 1.0)


def test_notices_and_spdx_identifiers_distinguish_related_licenses(spark):
    expected = {
        "Licensed under a Creative Commons Attribution 4.0 International License.": [
            "cc-by"
        ],
        "Distributed under the terms of the Creative Commons Attribution Licence": [
            "cc-by"
        ],
        "Available under the Creative Commons Attribution-ShareAlike 4.0 License": [
            "cc-by-sa"
        ],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "# SPDX-License-Identifier: LGPL-3.0-only": ["lgpl-3.0"],
        "SPDX-License-Identifier: BSD-4-Clause": [],
    }
    result = scan_licenses(documents(spark, expected))
    assert dict(result.select("text", "labels").collect()) == expected


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    template = (
        "a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>> "
        '<<var;name="any";match=".+">> <<var;name="some";match="b|c c">> d'
    )
    expected = {
        start: end
        for end in range(len(letters) + 1)
        if (match := re.search("a(bc?)?.{0,2}(b|cc)d$", letters[:end]))
        for start in [match.start()]
    }
    assert (
        dict(TokenAutomaton(template, 2).find([c.encode() for c in letters]))
        == expected
    )


@pytest.mark.parametrize(
    "markup",
    ["", "<<beginOptional>> a", "a <<endOptional>>", "a <<what>>", '<<var;name="x">>'],
)
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup, 5)


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, "MIT License")] * 2), "matches", "score", "label"
    )
    actual = [
        (row.labels, row.score, row.label) for row in scan_licenses(docs).collect()
    ]
    assert actual == [(["mit"], 0.5, "mine")] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
