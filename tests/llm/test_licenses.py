import random
import re

import pytest

from pitchside.llm import queries
from pitchside.llm.license_rules import CONFIDENCE_BY_PRIORITY, RULES, Priority, Rule
from pitchside.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    make_edge_case_documents,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
    "Photo: CC-BY. Text: CC BY-ND": "cc-by,cc-by-nd",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
    "see https://creativecommons.org/licenses/by-nc/2.5/": "cc-by-nc-2.5",
    "under the GNU General Public License, version 3.": "gpl-3.0",
    "the GNU Lesser General Public License": "lgpl",
    "GNU Lesser General Public License v2.1 or later": "lgpl-2.1",
    "GNU Affero General Public License v3.0": "agpl-3.0",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "Released under the MIT License. ALL RIGHTS\nRESERVED": "mit,reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "a 3-clause BSD license, or MPL 2.0": "bsd-3-clause,mpl-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "© 2020. Tous droits réservés.": "reserved",
    "This code is not licensed under the GPL.": "",
    "an engine of 50 cc by design": "",
    "Er kam mit dem Zug, the Apache helicopter did not": "",
    "acc by, cc bye, cc\u00a0by, general publicé license": "",
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_rule_matches(text):
    """Match every rule against the full text and resolve overlapping detections by pairwise comparison."""
    normalized = " " + " ".join(tokenize(text))
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(rf" (?:{rule.regex})(?!\S)", normalized):
            first_token = normalized.count(" ", 0, match.start())
            detections.append(
                (
                    set(range(first_token, first_token + match[0].count(" "))),
                    rule_index,
                    rule,
                )
            )

    def suppresses(winner, loser):
        if winner[2].priority != loser[2].priority:
            return winner[2].priority > loser[2].priority and winner[0] & loser[0]
        return winner[0] > loser[0] or (winner[0] == loser[0] and winner[1] < loser[1])

    return [
        hit[2]
        for hit in detections
        if hit[2].label and not any(suppresses(other, hit) for other in detections)
    ]


def test_notices_are_labelled_by_most_specific_rule(spark):
    scanned_df = scan_licenses(
        create_test_df(spark, [(None, text, None) for text in NOTICES])
    )
    assert {row.text: ",".join(row.licenses) for row in scanned_df.collect()} == NOTICES
    assert_extra_columns_preserved(scanned_df)


def generate_matching_text(regex, rng):
    """Generate a random string that matches a rule's regex, expanding the innermost groups first."""

    def choose(options, optional):
        return rng.choice([*options, *[""] * bool(optional)])

    text = regex.replace(r"\S+", "word").replace("0-9", "0123456789")
    text = re.sub(
        r"\[([^]]+)](\?)?\+?",
        lambda match: choose(match[1].replace("-", ""), match[2]),
        text,
    )
    text = re.sub(r"([^)])\?", lambda match: choose(match[1], True), text)
    while "(" in text:
        text = re.sub(
            r"\(([^()]*)\)(\?)?",
            lambda match: choose(match[1].split("|"), match[2]),
            text,
        )
    return text


def test_every_rule_matches_its_generated_examples_in_spark(spark):
    rng = random.Random(2)
    examples = {
        (index, generate_matching_text(rule.regex, rng))
        for index, rule in enumerate(RULES)
        for _ in range(4)
    }
    assert [
        text for index, text in examples if not re.fullmatch(RULES[index].regex, text)
    ] == []
    scanned_df = scan_licenses(
        create_test_df(
            spark, [(index, f"Note: {text}, thanks.", None) for index, text in examples]
        )
    )
    assert (
        scanned_df.filter("NOT exists(detections, one -> one.rule = doc_id)")
        .select("text")
        .collect()
        == []
    )


def test_keyword_prefilter_and_windowing_match_full_text_scan(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices([*NOTICES, "lesser", "version 2", "x y z"], k=12))
        for _ in range(12)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        rules = reference_rule_matches(text)
        confidence = max(CONFIDENCE_BY_PRIORITY[rule.priority] for rule in rules)
        expected.append((doc_id, sorted({rule.label for rule in rules}), confidence))
    scanned_df = scan_licenses(
        create_test_df(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        )
    )
    assert_same_rows(
        scanned_df.select("doc_id", "licenses", "license_confidence"), expected
    )


def test_license_labels_reports_every_occurrence_of_common_phrases(spark, tmp_path):
    texts = [*NOTICES, "cc cc by by cc", "General Public License. CC BY; " * 20_000]
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, text, "a") for doc_id, text in enumerate(texts)],
    ]
    expected = []
    for doc_id, text, _ in rows:
        words = tokenize(text)
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                first,
                last,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = queries.license_labels(
        spark, write_data_dir(tmp_path, documents=rows)
    ).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert row.labels == ",".join(
            sorted(set(f"{row.base_labels},{row.licenses}".split(",")) - {""})
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.licenses)


def test_rejects_patterns_without_a_required_keyword():
    assert len(RULES) > 300 and all(rule.keywords for rule in RULES)
    for pattern in ("no keyword", "(free <beer> )?license", "license<s>"):
        with pytest.raises(ValueError):
            assert Rule("label", pattern, Priority.NAME).keywords
