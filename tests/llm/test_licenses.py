import random
import re

import pytest

from runsheet.llm import queries
from runsheet.llm.license_templates import LICENSES
from runsheet.llm.licenses import LshConfig, match_templates, scan_licenses
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    prose,
    table,
)

LICENSE_TEXTS = [
    (license_id, text) for license_id, _, _, texts in LICENSES for text in texts
]
LONGEST_TEXT_BY_LICENSE = dict(sorted(LICENSE_TEXTS, key=lambda entry: len(entry[1])))


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_template_containment_matches_brute_force(spark):
    rng, texts = random.Random(5), [*EDGE_CASE_TEXTS]
    for seed, (_, template) in enumerate(LICENSE_TEXTS * 4):
        words = template.split()
        # Corrupt the copies so that containment scores fall on both sides of the threshold.
        for position in rng.sample(
            range(len(words)), min(seed // len(LICENSE_TEXTS), len(words))
        ):
            words[position] = "smudge"
        prefix, suffix = (
            prose(seed, rng.choice([0, 1, 2, 380, 383, 1000])) for _ in range(2)
        )
        texts.append(f"{prefix}{' '.join(words)}\n{suffix}")
    expected = [
        (doc_id, license_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for license_id, template in LICENSE_TEXTS
        if (
            containment := len(doc_shingles & shingles(template))
            / len(shingles(template))
        )
        >= 0.8
    ]
    assert any(containment < 1 for *_, containment in expected)
    assert_rows(
        match_templates(create_documents_df(spark, texts)),
        "doc_id license containment",
        expected,
    )


def test_distinguishes_license_versions_and_reports_strictest_terms(spark):
    texts = [
        *map(
            LONGEST_TEXT_BY_LICENSE.get,
            ("GPL-2.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause"),
        ),
        f"ALL RIGHTS\nRESERVED. {prose(1, 100)} Released under the MIT License.",
        "Her fishing license reserved all rights.",
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, texts)).collect())
    assert [(row.licenses, row.terms) for row in rows] == [
        (["GPL-2.0"], "copyleft"),
        (["LGPL-3.0"], "copyleft"),
        (["BSD-2-Clause"], "permissive"),
        (["BSD-3-Clause"], "permissive"),
        (["All-Rights-Reserved", "MIT"], "proprietary"),
        ([], None),
    ]
    assert [(m.first_word, m.last_word) for m in rows[4].matches] == [
        (0, 2),
        (104, 107),
    ]


def test_notices_in_one_document_are_matched_independently(spark):
    filler = prose(3, 50)
    bsd2_text = LONGEST_TEXT_BY_LICENSE["BSD-2-Clause"]
    bsd3_text = LONGEST_TEXT_BY_LICENSE["BSD-3-Clause"]
    cc_licenses = ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"]
    cases = {
        f"CC BY-NC 4.0 {filler} CC BY-NC-SA 4.0": cc_licenses,
        "CC BY-NC-SA 4.0, CC BY-NC 4.0": cc_licenses,
        f"{bsd3_text} {bsd2_text}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd3_text} {bsd3_text}": ["BSD-3-Clause"],
        f"GNU General Public License, version 2. {filler} Fishing license, version 3": [
            "GPL-2.0"
        ],
        f"under the MIT dome {filler} the MIT license office": [],
        LONGEST_TEXT_BY_LICENSE["MIT"].replace("to deal", f"{prose(4, 12)} to deal"): [
            "MIT"
        ],
    }
    assert collect_column_by_doc_id(
        scan_licenses(create_documents_df(spark, cases)), "licenses"
    ) == list(cases.values())


def test_locates_every_occurrence_of_repeated_notice(spark):
    (row,) = scan_licenses(
        create_documents_df(spark, ["All rights reserved. " * 5000])
    ).collect()
    assert [m[:2] for m in row.matches] == [
        (start, start + 2) for start in range(0, 15_000, 3)
    ]


def test_custom_templates_with_duplicate_and_null_ids(spark):
    # Synthetic license templates.
    texts = ["for the eyes of Zorb only", "too short", None]
    schema = "license STRING, family STRING, terms STRING, text STRING"
    templates_df = table(
        spark, schema, [("Zorb", "Zorb", "internal", text) for text in texts]
    )
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (2, texts[1])]
    result_df = scan_licenses(
        table(spark, "doc_id LONG, text STRING", rows), templates_df
    )
    assert_rows(
        result_df, "doc_id terms", [(1, "internal"), (None, "internal"), (2, None)]
    )


def test_lsh_config_collision_probability_and_stride_validation():
    assert LshConfig().collision_probability(1 / 4) > 0.9998
    with pytest.raises(ValueError, match="stride"):
        LshConfig(window=4, stride=5)


def test_detects_every_notice_in_corpus(spark, sample):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    texts = collect_column_by_doc_id(
        queries.read_corpus_table(spark, sample, "documents"), "text"
    )
    expected = [
        [name for name, notice in notices.items() if notice in text] for text in texts
    ]
    assert any(expected)
    assert (
        collect_column_by_doc_id(queries.document_licenses(spark, sample), "licenses")
        == expected
    )
