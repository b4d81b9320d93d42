"""Tests for license template matching and inheritance from parent directories. The files here are synthetic."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_df,
    load,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillstream.llm.license_templates import PROPRIETARY, common_templates
from tillstream.llm.licenses import UNRECOGNISED, scan_licenses
from tillstream.llm.tables import read_corpus
from tillstream.llm.tfidf import compute_paired_similarity, compute_template_similarity

FILES_SCHEMA = "doc_id long, repo string, path string, text string"

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": PROPRIETARY,
}
MIT, APACHE, GPL, *_ = NOTICES

WRAPPED_HEADER = """/* Copyright 2020 Example. All rights reserved.
 *
 * This library is free software: you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation, either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() {}"""


def _detect_licenses(spark, texts, templates_df=None) -> dict:
    """Map each text to its detected license, scanning it as a regular file in a repo with no license files."""
    texts = list(texts)
    files_df = create_df(
        spark,
        [(doc_id, "a", "a.txt", text) for doc_id, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    return {
        texts[doc_id]: name
        for doc_id, name in collect_sorted_rows(
            scan_licenses(files_df, templates_df), "doc_id", "license"
        )
    }


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = ["a b c", "a a d", "e"]
    passages = ["a b", "d a a x x x", "y", "", "a b c"]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text: str) -> dict:
        idf = {
            term: 1
            + math.log(
                4 / (1 + sum(term in count_terms(template) for template in templates))
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = {
        (passage_id, template_id): sum(
            weight * compute_tfidf(template).get(term, 0)
            for term, weight in compute_tfidf(passage).items()
        )
        for passage_id, passage in enumerate(passages)
        for template_id, template in enumerate(templates)
    }
    result_df = compute_template_similarity(
        create_df(spark, enumerate(passages), "passage_id long, text string"),
        create_df(spark, enumerate(templates), "template_id long, text string"),
    )
    assert {row[:2]: row[2] for row in collect_sorted_rows(result_df)} == pytest.approx(
        {key: cosine for key, cosine in expected.items() if cosine}
    )


def test_similarity_shuffles_only_once_before_exploding_terms(spark, capsys):
    passages_df = create_df(
        spark, enumerate(["a b", "b c c"]), "passage_id long, text string"
    )
    templates_df = create_df(
        spark, enumerate(["a b c", "b"]), "template_id long, text string"
    )
    plan = get_query_plan(
        compute_template_similarity(passages_df, templates_df), capsys
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") > plan.rindex("Generate")


def test_thresholded_and_paired_similarities_are_subsets_of_all_scores(spark):
    texts = [
        "a b c",
        "e x",
        "e e x y z",
        "d a a x x x",
        "a a d",
        "b c a b",
        "y",
        "",
        None,
    ]
    rows = [(passage_id, passage_id % 3, text) for passage_id, text in enumerate(texts)]
    passages_df = create_df(
        spark, rows, "passage_id long, template_id long, text string"
    )
    templates_df = create_df(
        spark, enumerate(["a b c", "a a d", "e"]), "template_id long, text string"
    )
    all_scores = collect_sorted_rows(
        compute_template_similarity(passages_df, templates_df)
    )
    # The only in-vocabulary term of "e x" is exactly the template "e", so this cosine equals the passage's upper bound.
    min_cosine = next(cosine for *pair, cosine in all_scores if pair == [1, 2])
    assert_same_rows(
        compute_template_similarity(passages_df, templates_df, min_cosine),
        [row for row in all_scores if row[2] >= min_cosine],
    )
    assert_same_rows(
        compute_paired_similarity(passages_df, templates_df),
        [row for row in all_scores if row[1] == row[0] % 3],
    )


def test_detects_notices_in_corpus_documents(spark, corpus_dir):
    files_df = read_corpus(spark, corpus_dir, "documents").withColumns(
        {"repo": F.col("source"), "path": F.lit("a.txt")}
    )
    license_by_doc_id = dict(
        collect_sorted_rows(scan_licenses(files_df), "doc_id", "license")
    )
    for doc in load(corpus_dir, "documents"):
        assert license_by_doc_id[doc["doc_id"]] in (
            [name for notice, name in NOTICES.items() if notice in doc["text"]]
            or [None]
        )


def test_files_use_own_notice_or_inherit_nearest_directory_license(
    spark, no_broadcasts
):
    cases = [
        (("a", "LICENSE", MIT), ("MIT", "license_file", "LICENSE")),
        (("a", "./src//deep/x.py", None), ("MIT", "inherited", "LICENSE")),
        (("a", "lib/COPYING.txt", GPL), ("GPL-3.0", "license_file", "lib/COPYING.txt")),
        (("a", "lib/sub/x.c", ""), ("GPL-3.0", "inherited", "lib/COPYING.txt")),
        (("a", "lib/sub/x.c", ""), ("GPL-3.0", "inherited", "lib/COPYING.txt")),
        (("a", "lib/own.c", WRAPPED_HEADER), ("LGPL-2.1", "notice", "lib/own.c")),
        (
            ("a", "library/license.py", "Bring your driving license."),
            ("MIT", "inherited", "LICENSE"),
        ),
        (
            ("a", "vendor/LICENSE", "Ask us first."),
            (UNRECOGNISED, "license_file", "vendor/LICENSE"),
        ),
        (("a", "vendor/x.c", "code"), (UNRECOGNISED, "inherited", "vendor/LICENSE")),
        (("a", None, "code"), (None, None, None)),
        (("b", "lib/x.c", "code"), (None, None, None)),
        (
            ("b", "tag.c", "// SPDX-License-Identifier: BSD-3-Clause"),
            ("BSD-3-Clause", "notice", "tag.c"),
        ),
        (
            ("b", "long.txt", f"{generate_text(0, 50_000)} {APACHE}"),
            ("Apache-2.0", "notice", "long.txt"),
        ),
        ((None, "LICENSE-MIT", MIT), ("MIT", "license_file", "LICENSE-MIT")),
        (
            (None, "LICENSE-APACHE", APACHE),
            ("Apache-2.0", "license_file", "LICENSE-APACHE"),
        ),
        ((None, "x.c", "code"), ("Apache-2.0", "inherited", "LICENSE-APACHE")),
    ]
    files_df = with_conflicting_columns(
        create_df(spark, [(None, *file) for file, _ in cases], FILES_SCHEMA),
        "license directory own file_no",
    )
    result_df = scan_licenses(files_df).select(
        "repo", "path", "license", "origin", "license_path"
    )
    assert_same_rows(result_df, [(*file[:2], *expected) for file, expected in cases])


def test_detects_every_template_in_isolation(spark):
    expected = {
        transform(text): name
        for name, text in common_templates(spark).collect()
        for transform in (str, str.lower)
    }
    assert _detect_licenses(spark, expected) == expected


def test_detects_license_names_but_not_bare_versions_or_common_words(spark):
    expected = {
        "Distributed under the GPLv3.": "GPL-3.0",
        "gplv2": "GPL-2.0",
        "gpl-3.0": "GPL-3.0",
        "MIT": "MIT",
    }
    expected |= dict.fromkeys(["Kommst du\nmit?", "Changes\n\nVersion 2.0"])
    assert _detect_licenses(spark, expected) == expected


def test_detects_custom_templates_without_standard_license_keywords(spark):
    expected = {"Nur zum privaten Gebrauch": "Private", "As is": "Bare"}
    templates_df = create_df(spark, expected.items(), "text string, license string")
    assert _detect_licenses(spark, expected, templates_df) == expected


def test_detects_notices_embedded_in_other_text(spark):
    expected = {
        "Copyright (c) 2020 Jane Doe, released under the MIT License.": "MIT",
        "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this "
        "source tree.": "MIT",
        "Except where otherwise noted, content on this site is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Our photographs of wild birds are shared as CC BY-SA whenever their makers agree.": "CC-BY-SA-4.0",
        "After ten years the prisoner was released under the\nsupervision of a court.": None,
        "She studied at the MIT and later taught chemistry in Lyon.": None,
    }
    expected |= {
        f"{generate_text(1, 9)} {text} {generate_text(2, 200)}": name
        for name, text in common_templates(spark).collect()
    }
    assert _detect_licenses(spark, expected) == expected


def test_empty_input_and_templates(spark):
    assert scan_licenses(
        create_df(spark, [], FILES_SCHEMA),
        create_df(spark, [], "license string, text string"),
    ).isEmpty()
