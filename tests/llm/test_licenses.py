"""Tests the license set-similarity join against a brute-force comparison of all blocks and templates."""

import random
import textwrap
from collections import Counter

import pytest

from prefmatch.llm.license_templates import TEMPLATES, LicenseTemplate
from prefmatch.llm.licenses import scan_licenses
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similarity_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def sample_words(count: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(count)]

    templates = [sample_words(rng.randint(1, 30)) for _ in range(25)]
    texts = [sample_words(rng.randrange(300)) for _ in range(40)]
    expected = Counter()
    for template_id, template in enumerate(templates):
        stride = 8 if len(template) <= 8 else 64
        for doc_id, text in enumerate(texts):
            for start in range(0, len(text), stride):
                if 100 * len(
                    {*template} & {*text[start : start + 2 * stride]}
                ) >= percent * len({*template}):
                    expected[doc_id, start, template_id] = 1

    docs = documents(spark, enumerate(map(" ".join, texts)))
    scan = scan_licenses(
        docs,
        [LicenseTemplate("x", "x", " ".join(tokens)) for tokens in templates],
        containment=percent / 100,
    )
    assert expected
    assert rows(scan.matches.select("doc_id", "start", "template")) == expected


def test_labels_notices_regardless_of_offset_and_line_wrapping(spark):
    rng, texts = random.Random(1), []
    cases = [
        (template, offset)
        for template in TEMPLATES
        for offset in (0, 5, 11, 14, 61, 101, 127)
    ]
    for template, offset in cases:
        notice = textwrap.indent(textwrap.fill(template.text.upper(), 40), " * ")
        texts.append(
            f"{generate_text(rng, offset)}\n{notice}\n{generate_text(rng, 150)}"
        )
    for row in scan_licenses(documents(spark, enumerate(texts))).documents.collect():
        label = cases[row.doc_id][0].label
        assert (row.labels.split(","), row.score) == (
            sorted({label, *row.base_labels.split(",")} - {""}),
            1,
        )


def test_matches_edited_notice_but_not_scattered_words(spark):
    rng, notice = random.Random(2), TEMPLATES[0].text
    edited = notice.replace("hereby", "now").replace("merge", "mix")
    scattered = " ".join(f"{word} {generate_text(rng, 20)}" for word in notice.split())
    edited_row, scattered_row = sorted(
        scan_licenses(
            documents(spark, [(1, edited), (2, scattered)])
        ).documents.collect()
    )
    assert (edited_row.labels, scattered_row.labels, scattered_row.score) == (
        "mit",
        "",
        0,
    )
    assert 0.9 <= edited_row.score < 1


def test_rows_with_duplicate_ids_are_scanned_independently(spark, odd_docs):
    docs = odd_docs.unionByName(
        documents(spark, [(4, "All rights reserved.")]), allowMissingColumns=True
    )
    labels = rows(scan_licenses(docs).documents.select("labels", "score"))
    assert labels == {("", 0): odd_docs.count(), ("all-rights-reserved", 1): 1}


def test_empty_input_produces_empty_results(no_docs):
    assert [df.collect() for df in scan_licenses(no_docs)] == [[], []]
