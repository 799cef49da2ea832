import random
import re

from caregauge.llm.license_rules import RULES, LicenseRule
from caregauge.llm.licenses import scan_licenses
from caregauge.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    " * the GNU Lesser General Public\n * License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-3.0-only OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-3.0",
    ],
    "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa-4.0"
    ],
    "Creative Commons Attribution-NoDerivatives": ["cc-by-nd"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2020 Example. Tous droits réservés.": ["copyright", "proprietary"],
    "Mit Lizenz: transmit license plates of the Apache helicopter, with some artistic license, cc Bob.": [],
}


def test_rules_are_unique_and_every_alternative_contains_the_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 300
    for rule in RULES:
        pattern = rule.pattern
        while group := re.search(r"\([^()]*\)\??", pattern):
            requires_keyword = not group[0].endswith("?") and all(
                rule.keyword in option for option in group[0].split("|")
            )
            pattern = pattern.replace(
                group[0], f" {rule.keyword} " if requires_keyword else " ", 1
            )
        assert all(
            rule.keyword in option.split() for option in pattern.split("|")
        ), rule


def test_notices_get_their_most_specific_label(spark):
    rows = collect_by_id(scan_licenses(documents(spark, LICENSE_NOTICES)))
    assert [rows[doc_id].labels for doc_id in range(len(LICENSE_NOTICES))] == list(
        LICENSE_NOTICES.values()
    )


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random string that matches a rule's regex pattern."""
    pattern = (
        re.sub(r"\(\?!([^()]|\([^()]*\))*\)", "", pattern)
        .replace("(?=", "(")
        .replace(r"\w+", "word")
    )
    pattern = re.sub(
        r"(\[[^]]*\])\{(\d)\}", lambda match: match[1] * int(match[2]), pattern
    )
    pattern = re.sub(
        r"\[([^]]*)\]", lambda match: rng.choice(match[1].replace("-", "")), pattern
    )
    pattern = (
        "(" + re.sub(r"([^)])\?", r"(\1)?", re.sub(r"\{0,\d+\}", "?", pattern)) + ")"
    )
    while group := re.search(r"\(([^()]*)\)(\??)", pattern):
        pattern = pattern.replace(
            group[0], rng.choice(group[1].split("|") + [""] * len(group[2])), 1
        )
    return pattern


def brute_force_detect_licenses(text: str) -> list[tuple]:
    """Apply every rule to normalized text and resolve overlaps by comparing all pairs of detections."""
    detections = [
        (text.count(" ", 0, match.start()), text.count(" ", 0, match.end()), priority)
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text, re.ASCII)
    ]

    def contains(outer: tuple, inner: tuple) -> bool:
        return (
            outer[2] < inner[2]
            if outer[:2] == inner[:2]
            else outer[0] <= inner[0] and inner[1] <= outer[1]
        )

    def suppresses(other: tuple, detection: tuple) -> bool:
        return (
            other[0] <= detection[1]
            and detection[0] <= other[1]
            and other[2] < detection[2]
        )

    outermost = [
        detection
        for detection in detections
        if not any(contains(other, detection) for other in detections)
    ]
    return sorted(
        (
            *detection,
            detection not in outermost
            or any(suppresses(other, detection) for other in outermost),
        )
        for detection in detections
    )


def test_every_rule_fires_and_detections_match_brute_force(spark):
    rng = random.Random(6)
    examples = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    texts = examples + [
        " ".join(
            generate_matching_text(rule.pattern, rng)
            for rule in rng.choices(RULES, k=8)
        )
        for _ in range(200)
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [
            (*detection[:3], detection.suppressed) for detection in rows[i].detections
        ] == brute_force_detect_licenses(text), text
        assert i >= len(RULES) or i in [
            detection.priority for detection in rows[i].detections
        ], text


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = ["b c", "a b", "c d", "y", "x y z", "x y z"]
    rules = [
        LicenseRule(f"rule{i}", pattern[0], pattern, 0.1 * (i + 1))
        for i, pattern in enumerate(patterns)
    ]
    row = scan_licenses(documents(spark, ["A b, c d; x y z. a b"]), rules).first()
    assert [
        (
            detection.first_word,
            detection.last_word,
            detection.priority,
            detection.suppressed,
        )
        for detection in row.detections
    ] == [
        *[(0, 1, 1, True), (1, 2, 0, False), (2, 3, 2, True)],
        *[(4, 6, 4, False), (4, 6, 5, True), (5, 5, 3, True), (7, 8, 1, False)],
    ]
    assert (row.labels, row.score) == (["rule0", "rule1", "rule4"], 0.5)


def test_reports_base_phrases_contained_in_longer_matches(spark, tmp_path):
    texts = [
        "é_Apache  LICENSE 2.0; lesser general-public license",
        "MİT license, émit license",
    ]
    texts.append("mit license " * 30_000)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(license_findings(spark, str(tmp_path))) == [
        (0, 9, 2, 1, 6, "apache,gpl", "apache,apache-2.0,gpl,lgpl", 0.95),
        (1, 4, 0, None, None, "", "", 0.0),
        (2, 60_000, 30_000, 0, 59_998, "mit", "mit", 0.8),
    ]


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *["MIT license"] * 3],
        [*range(len(EDGE_CASE_TEXTS)), 9, 9, None],
    )
    rows = scan_licenses(
        with_conflicting_columns(docs, "words version line copies labels")
    ).collect()
    assert sorted(row.n_words for row in rows if not row.detections) == [
        0,
        0,
        0,
        1,
        1,
        1,
        3,
    ]
    assert sorted(
        (row.doc_id or 0, len(row.detections)) for row in rows if row.labels
    ) == [(0, 1), (9, 1), (9, 1)]
    assert scan_licenses(docs.limit(0)).collect() == []
