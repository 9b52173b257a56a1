"""Tests for licence scanning against brute-force template matching. The notices are synthetic."""

import random
import re
import textwrap
from itertools import accumulate, combinations, pairwise

import pytest

from shutterwatch.llm import queries
from shutterwatch.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from shutterwatch.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import get_final_plan, collect_as_dict


def test_job_detects_notices_without_python_udfs(spark, small_dir):
    result = queries.license_scan(spark, small_dir)
    has_license = {
        doc_id: license_id is not None
        for doc_id, license_id in collect_as_dict(result, "doc_id", "license").items()
    }
    texts = read_texts(small_dir)
    assert has_license == {
        doc_id: bool(re.search("(?i)license|rights reserved", text))
        for doc_id, text in texts.items()
    }
    assert any(has_license.values())
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(result)
    )


def test_each_template_matches_its_own_license(spark):
    result = scan_licenses(documents(spark, enumerate(text for _, text in TEMPLATES)))
    assert collect_as_dict(result, "doc_id", "license", "dice") == {
        n: (name, 1.0) for n, (name, _) in enumerate(TEMPLATES)
    }


def test_detects_licenses_regardless_of_formatting(spark):
    header = textwrap.indent(textwrap.fill(LICENSE_TEXTS["GPL-2.0"], 60), "# ")
    cases = {
        f"Copyright 2020 Some One\n\n{replace_random_words(LICENSE_TEXTS['MIT'], 1, 5)}": [
            "MIT"
        ],
        f"# {generate_text(1, 40)}\n#\n{header}\n#\n{generate_text(2, 400)}": [
            "GPL-2.0"
        ],
        f"{generate_text(3, 30)} © Some Firm. All rights reserved. {generate_text(4, 30)}": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "RELEASED UNDER THE MIT LICENCE\r\nLicensed under CC BY-SA 4.0": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        "She was released under the terms of her parole, and lost her driving license.": [],
    }
    result = scan_licenses(documents(spark, enumerate(cases)))
    assert collect_as_dict(result, "doc_id", "licenses") == dict(
        enumerate(cases.values())
    )


def format_license_paragraphs(license_id):
    return re.sub(
        r"\n(?= +(\d\. |The above|THE SOFTWARE IS|THIS SOFTWARE IS))",
        "\n\n",
        LICENSE_TEXTS[license_id],
    )


def test_detects_multi_paragraph_licenses_in_long_texts(spark):
    cases = [
        (name, text)
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
        for text in (
            f"{generate_text(1, 450)}\n{format_license_paragraphs(name)}\n\n{generate_text(2, 900)}",
            textwrap.indent(format_license_paragraphs(name), "#", lambda line: True)
            + f"\n{generate_text(3, 400)}",
            f"{generate_text(4, 300)} see {format_license_paragraphs(name).strip()} and {generate_text(5, 300)}",
        )
    ]
    result = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    actual = collect_as_dict(result, "doc_id", "license", "dice", "licenses", "passage")
    for doc_id, (name, text) in enumerate(cases):
        *match_fields, passage = actual[doc_id]
        assert match_fields == [name, 1.0, [name]]
        assert passage in text and re.findall(r"\w+", passage) == re.findall(
            r"\w+", LICENSE_TEXTS[name]
        )


def test_detects_inline_notices_and_modified_or_adjacent_licenses(spark):
    mit = format_license_paragraphs("MIT")
    bsd = format_license_paragraphs("BSD-3-Clause")
    cases = {
        "İ say this project is released under the MIT License, as the file beside this one explains.": [
            "MIT"
        ],
        "The photos are licensed under CC BY-NC-SA 4.0 unless their captions say otherwise.": [
            "CC-BY-NC-SA-4.0"
        ],
        "This work is licensed under the terms that the two parties agreed on in writing last year.": [],
        mit.replace("The above", f"{generate_text(3, 70)}\n\nThe above"): ["MIT"],
        mit[: mit.index("FITNESS")]: ["MIT"],
        f"All rights reserved.{bsd}{mit}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        f"{bsd}{format_license_paragraphs('BSD-2-Clause')}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"Provided under the ISC License.{bsd}": ["BSD-3-Clause", "ISC"],
    }
    texts = [
        f"{generate_text(1, 400)}\n\n{case}\n\n{generate_text(2, 400)}"
        for case in cases
    ]
    result = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_as_dict(result, "doc_id", "licenses") == dict(
        enumerate(cases.values())
    )


def brute_force_license_match(text, templates, threshold):
    """Return the best licence, its Dice score and all matched licences. Only blank lines count as passage breaks."""
    words = text.split()
    bounds = list(
        accumulate(
            (len(paragraph.split()) for paragraph in text.split("\n\n")), initial=0
        )
    )
    matches = []
    for name, template_text in templates:
        width, template_bigrams = len(template_text.split()), set(
            brute_force.windows(template_text.split(), 2)
        )
        windows = [(start, start + width) for start in range(len(words) - width + 1)]
        paragraph_spans = [
            (a, b)
            for a, b in combinations(bounds, 2)
            if 2 * width / (width + b - a) >= threshold
        ]
        for start, end in {
            (0, len(words)),
            *pairwise(bounds),
            *windows,
            *paragraph_spans,
        }:
            passage_bigrams = set(brute_force.windows(words[start:end], 2))
            dice = (
                2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams))
            )
            if dice >= threshold:
                matches.append((-dice, start - end, name, start, end))
    selected = []
    for neg_dice, _, name, start, end in sorted(matches):
        if all(
            2 * (min(end, b) - max(start, a)) < end - start for _, _, a, b in selected
        ):
            selected.append((neg_dice, name, start, end))
    return (
        (min(selected)[1], -min(selected)[0], sorted({match[1] for match in selected}))
        if selected
        else (None, None, [])
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75])
@pytest.mark.parametrize("small_blocks", [False, True])
def test_pruning_preserves_all_matches(spark, monkeypatch, threshold, small_blocks):
    if small_blocks:
        monkeypatch.setattr("shutterwatch.llm.licenses.BLOCK_WORDS", 7)
    rng = random.Random(2)
    vocabulary = ["a", "bb", "ccc", "dddd", "eeeee"]
    templates = [
        (f"L{n}", " ".join(rng.choices(vocabulary, k=rng.randint(2, 20))))
        for n in range(12)
    ]
    texts = {
        n: " ".join(rng.choices(vocabulary[: 2 + n % 4], k=rng.randrange(25)))
        for n in range(400)
    }
    texts |= {
        400 + n: "\n\n".join(texts[k] for k in range(n, 400, 40)) for n in range(20)
    }

    result = scan_licenses(documents(spark, texts), templates, threshold)
    expected = {
        doc_id: brute_force_license_match(text, templates, threshold)
        for doc_id, text in texts.items()
    }
    assert collect_as_dict(result, "doc_id", "license", "dice", "licenses") == expected


def test_handles_dirty_rows(spark):
    texts = dict(
        enumerate(
            [
                f"{generate_text(1, 100_000)}\nReleased under the ISC License.",
                *EDGE_CASE_TEXTS,
                "license",
            ]
        )
    )
    docs = make_dirty_documents(spark, texts)
    assert collect_as_dict(scan_licenses(docs), "doc_id", "licenses") == dict.fromkeys(
        texts, []
    ) | {0: ["ISC"]}
    assert collect_as_dict(
        scan_licenses(docs, templates=[]), "doc_id", "license"
    ) == dict.fromkeys(texts)
