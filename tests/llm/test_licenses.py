import random
import re

from pushback.llm.license_templates import standard_template_rows, load_license_texts
from pushback.llm.licenses import bands_needed, scan_licenses
from pushback.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    prose,
)

LICENSE_TEXTS = standard_template_rows()


def trigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = bands_needed(0.25, 1e-6)
    assert (1 - 0.25**2) ** n_bands <= 1e-6 < (1 - 0.25**2) ** (n_bands - 1)


def test_detects_all_standard_templates_and_distinguishes_similar_licenses(spark):
    texts = [
        f"{prose(doc_id, doc_id)}\n{text.upper()}\n{prose(20, 0)}"
        for doc_id, (*_, text) in enumerate(LICENSE_TEXTS)
    ]
    best_matches = (
        scan_licenses(make_numbered_documents(spark, texts)).filter("is_best").collect()
    )
    assert {(row.doc_id, row.license) for row in best_matches} == {
        (doc_id, row[0]) for doc_id, row in enumerate(LICENSE_TEXTS)
    }
    actual = {
        (row.doc_id, row.template, row.containment, row.start_word)
        for row in best_matches
    }
    assert actual >= {
        (doc_id, template, 1.0, doc_id)
        for doc_id, (_, template, _) in enumerate(LICENSE_TEXTS)
    }


def test_distinguishes_full_texts_from_quoted_similar_or_adjacent_licenses(spark):
    full_texts = load_license_texts()
    # The copyright holder's name and the text modifications are synthetic test data.
    cases = [
        (full_texts["BSD-3-Clause"], {"BSD-3-Clause"}),
        (
            full_texts["BSD-3-Clause"].replace(
                "the copyright holder", "Example Widgets"
            ),
            {"BSD-3-Clause"},
        ),
        (
            full_texts["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "AUTHOR"),
            {"BSD-2-Clause"},
        ),
        (full_texts["Apache-2.0"].split("APPENDIX")[0], {"Apache-2.0"}),
        (full_texts["MPL-2.0"].replace("http:", "https:"), {"MPL-2.0"}),
        (
            re.sub("(?i)GNU General", "GNU Affero General", full_texts["GPL-3.0"]),
            {"AGPL-3.0"},
        ),
        (
            full_texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial"),
            {"CC-BY-NC-4.0"},
        ),
        (
            full_texts["MIT"] + full_texts["Apache-2.0"] + full_texts["GPL-3.0"],
            {"MIT", "Apache-2.0", "GPL-3.0"},
        ),
    ]
    for pair in [
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("MIT", "Unlicense"),
        ("GPL-2.0", "LGPL-2.1"),
    ]:
        cases += [
            (full_texts[first] + full_texts[second], set(pair))
            for first, second in (pair, pair[::-1])
        ]
    best_matches = (
        scan_licenses(make_numbered_documents(spark, [text for text, _ in cases]))
        .filter("is_best")
        .collect()
    )
    actual = [
        {row.license for row in best_matches if row.doc_id == doc_id}
        for doc_id in range(len(cases))
    ]
    assert actual == [licenses for _, licenses in cases]


def test_modified_templates_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    templates = [
        (f"L{size}", "text", " ".join(generate_words(size, size)))
        for size in (7, 12, 34, 35, 66, 200)
    ]
    texts = []
    for i in range(120):
        words = templates[i % len(templates)][2].split()
        for position in rng.sample(
            range(len(words)), rng.randint(0, 1 + len(words) // 10)
        ):
            words[position] = "altered"
        texts.append(" ".join([prose(i, 500 + i), *words, prose(30, 900)]))
    expected = set()
    for doc_id, text in enumerate(texts):
        for name, _, template_text in templates:
            n_shared = len(trigrams(text) & trigrams(template_text))
            n_template_shingles = len(trigrams(template_text))
            if 100 * n_shared >= 80 * n_template_shingles:
                expected.add((doc_id, name, n_shared, n_shared / n_template_shingles))
    invalid_templates = [("short", "text", "two words"), ("null", "text", None)]
    templates_df = create_literal_table(
        spark,
        templates * 2 + invalid_templates,
        "license string, template string, text string",
    )
    actual = scan_licenses(make_numbered_documents(spark, texts), templates_df).select(
        "doc_id", "license", "n_shared", "containment"
    )
    assert 30 < len(expected) < 110
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_handles_edge_cases_duplicates_and_match_at_end_of_long_text(spark):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{prose(30_000, 1)} {notice}"),
        *[(21, f"{notice} {prose(50, 2)} {notice}")] * 2,
        (22, "Released under the MIT"),
        (22, "so is the MIT License"),
        (None, notice),
    ]
    matches = (
        scan_licenses(documents(spark, rows))
        .select("doc_id", "license", "start_word", "end_word")
        .collect()
    )
    assert len(matches) == 3
    assert set(map(tuple, matches)) == {
        (20, "MIT", 30_001, 30_005),
        (21, "MIT", 1, 5),
        (None, "MIT", 1, 5),
    }
