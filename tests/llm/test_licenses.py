import random
import re

import pytest

from cardmill.llm.licenses import Notice, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, edit_distance, generate_text
from tests.support import collect_sorted_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def scan_texts(spark, texts, *notices):
    return [
        matches
        for *_, matches in collect_sorted_rows(
            scan_licenses(make_corpus(spark, enumerate(texts)), *notices)
        )
    ]


def test_notices_are_reported_with_their_spans(spark):
    # The misspelled notices are synthetic test data.
    cases = {
        "é\U0001f600 Released UNDER\n the (MIT) License.": [
            ("mit", 0, "UNDER\n the (MIT) License")
        ],
        "undr the mit licence": [("mit", 2, "undr the mit licence")],
        "a under themit license b": [("mit", 1, "under themit license")],
        "CC BY-NC, cc_by_nc": [
            ("cc-by-nc", 0, "CC BY-NC"),
            ("cc-by-nc", 0, "cc_by_nc"),
        ],
        "Apache Licence, Version 2.0": [("apache-2", 1, "Apache Licence, Version 2")],
        "Apache License, Version 1.1": [],
        "apache license version 20": [],
        "under the BSD license, acc by nc, cc by ncé": [],
        f"{generate_text(200_000, 0)} all rights reserved": [
            ("all-rights-reserved", 0, "all rights reserved")
        ],
    }
    for (text, expected), matches in zip(
        cases.items(), scan_texts(spark, cases), strict=True
    ):
        spans = [text[match["start_char"] : match["end_char"]] for match in matches]
        assert [
            (m["label"], m["edits"], span) for m, span in zip(matches, spans)
        ] == expected
        for match, span in zip(matches, spans):
            assert WORD.findall(text)[
                match["start_word"] : match["end_word"]
            ] == WORD.findall(span)


def test_fuzzy_matching_does_not_confuse_similar_licenses(spark):
    # The misspelled notices are synthetic test data.
    cases = {
        "Released under the MPL license": ["mpl"],
        "under the MITRE license, the Smith license or under the MTI license": [],
        "The MIT License (MIT)": ["mit"],
        "distributed undre the MIT licnse": ["mit"],
        "// SPDX-License-Identifier: GPL-3.0-only": ["gpl"],
        "SPDX-Licence-Identifer: LGPL-2.1": ["lgpl"],
        "SPDX-License-Identifier: Apache-2.0\nSPDX-License-Identifier: MIT": [
            "apache-2",
            "mit",
        ],
        "SPDX-License-Identifier: Apache-1.1 and SPDX-License-Identifier: NPL-1.0": [],
    }
    labels = [
        [match["label"] for match in matches] for matches in scan_texts(spark, cases)
    ]
    assert labels == list(cases.values())


def test_seed_filter_finds_all_spans_within_max_edit_distance(spark):
    phrase = "use it for any good"
    rng = random.Random(0)

    def mutate_phrase():
        text = phrase
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", " ", "o", "é"])
                + text[pos + rng.randrange(2) :]
            )
        return f"{rng.choice(['', 'a ', 'use '])}{text}{rng.choice(['', ' d', 'ness'])}"

    def min_edit_distance(text):
        words = text.split()
        spans = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        return min(4, *(edit_distance(phrase, span) for span in spans))

    texts = [mutate_phrase() for _ in range(400)]
    results = scan_texts(spark, texts, [Notice("made-up", phrase, 3)])
    assert [min([4, *(m["edits"] for m in matches)]) for matches in results] == [
        *map(min_edit_distance, texts)
    ]


def test_edge_case_rows_and_empty_inputs(spark):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    expected = [(doc_id, len(WORD.findall(text or "")), []) for doc_id, text in rows]
    assert collect_sorted_rows(scan_licenses(make_corpus(spark, rows))) == expected
    assert collect_sorted_rows(scan_licenses(make_corpus(spark, rows), [])) == expected
    assert scan_texts(spark, []) == []
    with pytest.raises(ValueError):
        scan_licenses(make_corpus(spark, rows), [Notice("any", "ab", 2)])


def test_exact_matches_may_overlap(spark):
    (matches,) = scan_texts(spark, ["la la la"], [Notice("song", "la la", 1)])
    assert [match["start_word"] for match in matches] == [0, 1]
