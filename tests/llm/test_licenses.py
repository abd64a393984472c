"""Tests for license detection against known notices and a brute-force search."""

import pytest
import regex

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tillcast.llm.license_templates import LICENSE_TEMPLATES
from tillcast.llm.licenses import min_required_bands, miss_probability, scan_licenses
from tillcast.llm.queries import license_notices

MIT_GRANT = max((text for name, text in LICENSE_TEMPLATES if name == "MIT"), key=len)


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def extract_shingles(text):
    words = tokenize(text)
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


TEMPLATES = [(name, extract_shingles(template)) for name, template in LICENSE_TEMPLATES]


def find_template_matches(words, name, shingles):
    """Yield the word span and containment score of each template match."""
    template, width = set(shingles), len(shingles[0])
    doc_shingles = {i: tuple(words[i : i + width]) for i in range(len(words))}
    hits = [
        (i, i - n)
        for i in doc_shingles
        if doc_shingles[i] in template
        for n, s in enumerate(shingles)
        if s == doc_shingles[i]
    ]
    for start in {start for _, start in hits}:
        other_templates = [
            set(other) for other_name, other in TEMPLATES if other_name != name
        ]
        similar_templates = [
            other
            for other in other_templates
            if 2 * len(template & other) >= len(template)
        ]
        distinguishing = template - template.intersection(*similar_templates)
        positions = [
            i for i, offset in hits if 0 <= offset - start <= len(template) // 5
        ]
        matched = {doc_shingles[i] for i in positions}
        if distinguishing <= matched and len(matched) / len(template) >= 0.8:
            yield set(range(min(positions), max(positions) + width)), len(
                matched
            ) / len(template)


def brute_force_licenses(text):
    words = tokenize(text)
    notices = [
        (span, (-containment, -len(set(shingles)), name))
        for name, shingles in TEMPLATES
        for span, containment in find_template_matches(words, name, shingles)
    ]
    matches = [
        match
        for span, match in notices
        if not any(span < other for other, _ in notices)
    ]
    best = (min(matches)[2], -min(matches)[0]) if matches else (None, None)
    return sorted({name for *_, name in matches}), *best


def make_gnu_header(title, version):
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {title} Public License as published by the Free Software Foundation, either"
        f" version {version} of the License, or (at your option) any later version. See the GNU"
        f" {title} Public License for more details."
    )


def test_distinguishes_similar_licenses(spark):
    bsd = (
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    )
    third_clause = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior written"
        " permission."
    )
    expected_by_text = {
        make_gnu_header("General", 2): ["GPL-2.0"],
        make_gnu_header("General", 3): ["GPL-3.0"],
        make_gnu_header("General", 3).replace("can", "may well"): ["GPL-3.0"],
        make_gnu_header("General", 4): [],
        make_gnu_header("Lesser General", 3): ["LGPL-3.0"],
        make_gnu_header("Lesser General", 2.1): ["LGPL-2.1"],
        make_gnu_header("Affero General", 3): ["AGPL-3.0"],
        make_gnu_header("General", 2)
        + make_gnu_header("Lesser General", 3): ["GPL-2.0", "LGPL-3.0"],
        "GNU General Public License version 2; GNU Lesser General Public License version 3": [
            "GPL-2.0",
            "LGPL-3.0",
        ],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT-0\nSPDX-License-Identifier: MIT": [
            "MIT",
            "MIT-0",
        ],
        "SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
        "CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(third_clause): ["BSD-3-Clause"],
        MIT_GRANT.replace("any person", "any natural or legal person"): ["MIT"],
    }
    actual = scan_licenses(documents(spark, enumerate(expected_by_text))).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(actual, enumerate(expected_by_text.values()))


def test_license_report_on_realistic_corpus(spark, corpus_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = []
    for doc_id, text in query_duckdb(corpus_dir, "SELECT doc_id, text FROM documents"):
        normalized = " ".join(tokenize(text))
        licenses = [
            name
            for name, notice in notices.items()
            if " ".join(tokenize(notice)) in normalized
        ]
        expected.append(
            (
                doc_id,
                ",".join(licenses),
                *(brute_force_licenses(text)[1:] if licenses else [None] * 2),
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(license_notices(spark, corpus_dir), expected)


def test_detects_all_templates_at_any_offset_without_false_positives(spark):
    texts = [
        f"{generate_text(prefix_words, template)}\n{template.upper()} {generate_text(suffix_words, prefix_words)}"
        for _, template in LICENSE_TEMPLATES
        for prefix_words, suffix_words in (
            (0, 0),
            (0, 9),
            (1, 1),
            (2, 0),
            (30, 30),
            (31, 2),
            (32, 0),
        )
    ]
    lightly_edited = replace_words(MIT_GRANT, 10, 40)
    heavily_edited = replace_words(MIT_GRANT, 10, 25, 40)
    texts += [
        lightly_edited,
        heavily_edited,
        "small rights reserved",
        "all rights, not reserved",
    ]
    texts += [
        f"{generate_text(20_000, 1)} {MIT_GRANT}. CC BY-NC 4.0. All rights reserved."
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, MIT_GRANT),
        (7, MIT_GRANT),
        (7, MIT_GRANT),
        *enumerate(texts),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)),
        [(i, *brute_force_licenses(t)) for i, t in rows],
    )
    assert (
        brute_force_licenses(lightly_edited)[1] == "MIT"
        and brute_force_licenses(heavily_edited)[1] is None
    )


def test_custom_templates_match_across_broadcast_batches(spark):
    templates = [
        ("pair", "share alike"),
        ("chant", "no " * 6),
        ("word", "free"),
        ("", ""),
    ]
    docs = documents(
        spark, enumerate(["x share-alike y", "oh no no no no no", "free", "no no"])
    )
    actual = scan_licenses(docs, templates, max_broadcast_bands=400).select(
        "doc_id", "license"
    )
    assert_rows_equal(actual, enumerate(["pair", "chant", None, None]))
    assert scan_licenses(docs, []).filter("license IS NULL").count() == 4


def test_band_count_is_minimal_for_worst_case_template():
    short, long = [2], [4] * 5000
    bands = min_required_bands([short, long], 1e-4)
    assert miss_probability(short, bands) <= 1e-4 < miss_probability(short, bands - 1)
    assert miss_probability(long, bands) <= 1e-4
    with pytest.raises(ValueError):
        min_required_bands([short], 0)
