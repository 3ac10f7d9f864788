import random
import re
import textwrap
from importlib.resources import files

import numpy as np
import pytest

from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallyhouse.llm.licenses import align, scan_licenses, winnow
from tallyhouse.llm.queries import license_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
)
from tests.support import rows

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, *args):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    result = rows(scan_licenses(documents(spark, enumerate(texts)), *args))
    return [
        [(m.license, m.coverage, texts[doc_id][m.start : m.end]) for m in matches]
        for doc_id, matches in result
    ]


def render_template(template):
    return template.text.replace("{{", "").replace("}}", "")


def reference_alignment_score(template, text):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for template_word in template:
        row = [0]
        for j, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if template_word == text_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 2**60, 1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 500


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(200):
        template, text = (rng.integers(0, 4, rng.integers(1, 15)) for _ in range(2))
        score, pairs = align(template, text, -len(template), len(text))
        assert score == reference_alignment_score(template, text)
        assert all(template[i] == text[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_each_template_matches_only_its_own_license(spark):
    padding = " ".join(generate_words(1, 30))
    result = scan_texts(
        spark,
        [
            f"{padding} {render_template(template)} {padding}"
            for template in DEFAULT_TEMPLATES
        ],
    )
    assert [[match[:2] for match in matches] for matches in result] == [
        [(t.license, 1.0)] for t in DEFAULT_TEMPLATES
    ]


def test_reworded_comment_is_matched_with_correct_span(spark):
    words = next(
        render_template(t)
        for t in DEFAULT_TEMPLATES
        if t.license == "MIT" and len(t.text) > 200
    ).split()
    # The notice is corrupted on purpose: one word changed, two dropped and three added.
    edited = [
        *words[:20],
        "altered",
        *words[21:40],
        *words[42:60],
        "three",
        "more",
        "words",
        *words[60:],
    ]
    comment = "\n * ".join(
        textwrap.wrap(" ".join(edited).upper().replace('"', "”"), 60)
    ).removesuffix(".")
    [[(license, coverage, span)]] = scan_texts(
        spark, [f"/* Größe 🙂 {comment}. */ int main() {{}}"]
    )
    assert (license, span) == ("MIT", comment)
    assert coverage == pytest.approx(1 - 3 / (len(words) + 1))


def test_near_misses_and_repeated_notices(spark):
    texts = [
        "Released under the Beer License.",
        "Licensed under the Apache License, Version 1.1.",
        "All human rights are reserved.",
        "Licensed under CC BY-NC-XY 4.0",
        "All rights reserved. " * 3 + "Shared under the MIT License",
    ]
    reserved_match = ("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved")
    assert scan_texts(spark, texts) == [
        [],
        [],
        [],
        [],
        [*[reserved_match] * 3, ("MIT", 0.8, "under the MIT License")],
    ]


def test_custom_templates_match_after_random_edits(spark):
    rng, templates, texts = random.Random(0), [], []
    for i in range(30):
        words = generate_words(i, 120)
        templates.append(Template(f"L{i}", " ".join(words)))
        edited = [
            word if rng.random() > 0.08 else rng.choice(["", "x", f"{word} y"])
            for word in words
        ]
        texts.append(
            " ".join(generate_words(100, 40) + edited + generate_words(101, 40))
        )
    assert [
        [match[0] for match in matches]
        for matches in scan_texts(spark, texts, templates)
    ] == [[template.license] for template in templates]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_texts(spark, [], [Template("X", "too short")])


def test_full_license_text_matches_only_its_own_id(spark):
    license_texts = {
        path.name[:-4]: path.read_text()
        for path in (files("tallyhouse.llm") / "license_texts").iterdir()
    }
    # Not the published AGPL text: approximate it by renaming the GPL and extending one section.
    renamed = re.sub(
        r"GNU\s+General",
        "GNU Affero General",
        license_texts["GPL-3.0"],
        flags=re.IGNORECASE,
    )
    license_texts["AGPL-3.0"] = renamed.replace(
        "13. Use with", f"13. {' '.join(generate_words(3, 110))} Use with"
    )
    variants = [
        (license, variant)
        for license, text in license_texts.items()
        for variant in (
            text,
            text.partition("END OF TERMS")[0],
            textwrap.indent(text.upper(), " * ") * 2,
        )
    ]
    result = scan_texts(spark, [text for _, text in variants])
    assert [{match[0] for match in matches} for matches in result] == [
        {license} for license, _ in variants
    ]
    full_match_counts = [
        sum(coverage > 0.99 and len(span) > 5000 for _, coverage, span in matches)
        for matches in result
    ]
    assert full_match_counts == [1, 1, 2] * len(license_texts)


def test_detects_creative_commons_notices_and_spdx_tags_but_ignores_mentions(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    spdx_tag = "// SPDX-License-Identifier: "
    expected = {
        cc_notice % "": ["CC-BY-4.0"],
        cc_notice % "-NonCommercial-ShareAlike": ["CC-BY-NC-SA-4.0"],
        cc_notice % "-NonCommercial-NoDerivatives": ["CC-BY-NC-ND-4.0"],
        spdx_tag + "MIT-0": ["MIT-0"],
        spdx_tag
        + "(GPL-2.0+ WITH Linux-syscall-note) OR 0BSD-->": [
            "GPL-2.0+ WITH Linux-syscall-note",
            "0BSD",
        ],
        "Add an SPDX-License-Identifier tag.": [],
        "Compare the GNU General Public License, Version 2.0, with the Apache License, Version 2.0.": [],
        "é " + spdx_tag + "MIT AND GPL-3.0-only\nand more": ["MIT", "GPL-3.0-only"],
    }
    result = scan_texts(spark, list(expected))
    assert [[match[0] for match in matches] for matches in result] == list(
        expected.values()
    )
    assert {match[2] for match in result[-1]} == {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only"
    }


def test_scan_matches_brute_force_alignment(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    def iter_alignments(template, text):
        """Repeatedly align the template against the full text, masking matched words after each pass."""
        segments = [tokenize(segment) for segment in re.split("{{|}}", template.text)]
        bounds = np.cumsum(list(map(len, segments)))
        template_words = np.array(sum(segments, []))
        while (
            alignment := align(template_words, text, -len(template_words), len(text))
        )[0] >= 0.75 * len(template_words):
            score, positions = alignment[0], dict(alignment[1])
            phrases = (
                [positions.get(i, -9) for i in range(*phrase)]
                for phrase in bounds[:-1].reshape(-1, 2)
            )
            if len(positions) >= 0.75 * len(template_words) and all(
                min(pos) >= 0 and max(pos) - pos[0] < len(pos) for pos in phrases
            ):
                yield score, len(positions) / len(
                    template_words
                ), template.license, min(positions.values()), max(positions.values())
            text[list(positions.values())] = ""

    def brute_force_matches(text):
        selected, text = [], tokenize(text)
        candidates = [
            match
            for template in templates
            for match in iter_alignments(template, np.array(text))
        ]
        for _, coverage, license, first, last in sorted(
            candidates, key=lambda match: (-match[0], -match[1])
        ):
            selected += [(first, last, license, coverage)] * all(
                last < a or b < first for a, b, *_ in selected
            )
        return [
            (license, coverage, " ".join(text[a : b + 1]))
            for a, b, license, coverage in sorted(selected)
        ]

    rng = random.Random(1)
    templates = [t for t in DEFAULT_TEMPLATES if len(t.text) < 1000]
    texts = []
    for i in range(60):
        sampled = rng.sample(templates, i % 2) + rng.sample(templates[-22:], i % 3 // 2)
        # Corrupted on purpose: one word in twenty is dropped or changed.
        notices = (
            [rng.choice([word] * 38 + ["", "x"]) for word in tokenize(t.text)]
            for t in sampled
        )
        texts.append(
            " ".join(
                tokenize(
                    " ".join(
                        generate_words(i, 9)
                        + [w for n in notices for w in n + generate_words(99, 30)]
                    )
                )
            )
        )
    result = scan_texts(spark, texts, templates)
    assert (
        result == list(map(brute_force_matches, texts)) and sum(map(len, result)) > 30
    )


def test_sample_corpus(spark, data_dir, sample_texts):
    result = license_notices(spark, data_dir)
    records = result.collect()
    spans = {
        (r.doc_id, sample_texts[r.doc_id][r.span_start : r.span_end], r.license)
        for r in records
        if r.license
    }
    assert spans == {
        (n, line, NOTICES[line])
        for n, text in sample_texts.items()
        for line in NOTICES
        if line in text
    }
    assert spans and {row.doc_id for row in records} == set(sample_texts)
    assert "Exchange" not in get_executed_plan(result)


def test_edge_case_rows(spark):
    long_text = " ".join(generate_words(2, 400_000)) + " Released under the MIT License"
    assert scan_texts(spark, [*EDGE_CASE_TEXTS, long_text]) == [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("MIT", 1.0, long_text[-30:])],
    ]
    docs = with_clashing_columns(
        documents(spark, [(None, "all rights reserved"), (1, ""), (1, "")]), "matches"
    )
    assert rows(scan_licenses(docs), "doc_id", "size(matches)") == [
        (None, 1),
        (1, 0),
        (1, 0),
    ]
    assert scan_texts(spark, []) == []
