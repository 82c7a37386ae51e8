import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fitledger.llm.license_templates import GNU_HEADER, TEMPLATES, LICENSE_TEXTS, TITLES
from fitledger.llm.licenses import LicenseMatcher, read_templates, scan_licenses
from fitledger.session import create_local_df
from tests.llm.corpora import collect_sorted, generate_text, with_clashing_columns

MIT = "Released under the MIT License."
APACHE = LICENSE_TEXTS["Apache-2.0"]
GPL = "SPDX-License-Identifier: GPL-3.0"
# Each entry is (path, text, expected license, path of the file that declares the license).
REPO_FILES = [
    (
        "p/LICENSE",
        f"Copyright 2025 Someone\n\n{LICENSE_TEXTS['MIT']}",
        "MIT",
        "p/LICENSE",
    ),
    ("p/a.py", generate_text(1, 50), "MIT", "p/LICENSE"),
    ("/p//./x/y/z/b.py", None, "MIT", "p/LICENSE"),
    ("p/x/own.py", f"{generate_text(2, 40_000)}\n# {GPL}", "GPL-3.0", "p/x/own.py"),
    ("p/x/license.py", GPL, "GPL-3.0", "p/x/license.py"),
    ("p/vendor/COPYING.txt", APACHE, "Apache-2.0", "p/vendor/COPYING.txt"),
    ("p/vendor/LICENSE-MIT", MIT, "MIT", "p/vendor/LICENSE-MIT"),
    *[("p/vendor/deep/c.py", "", "Apache-2.0", "p/vendor/COPYING.txt")] * 2,
    ("p/secret/licence.md", "Ask us first.", "NOASSERTION", "p/secret/licence.md"),
    ("p/secret/d.py", "code", "NOASSERTION", "p/secret/licence.md"),
    (
        "pq/e.py",
        "Released under the terms of a treaty, the license fee is 2.0.",
        None,
        None,
    ),
    *[
        ("top.py", "code", None, None),
        (None, "code", None, None),
        (None, MIT, "MIT", None),
    ],
]


def match_licenses(texts, templates=TEMPLATES, min_similarity=0.8, whole=False):
    matcher = LicenseMatcher(
        templates, min_similarity, TITLES if templates is TEMPLATES else ()
    )
    best_indices, similarity = matcher.match(
        pa.array(texts), np.full(len(texts), whole)
    )
    return [
        matcher.names[index].as_py() if index >= 0 else None for index in best_indices
    ], similarity


def test_detects_every_template_embedded_in_a_comment():
    comments = [re.sub(r"((?:\S+\s+){6})", r"\1\n * ", text) for _, text in TEMPLATES]
    licenses, similarity = match_licenses(
        [
            f"{generate_text(1, 30)}\n/* {comment} */\n{generate_text(2, 30)}"
            for comment in comments
        ]
    )
    assert licenses == [name for name, _ in TEMPLATES] and similarity == pytest.approx(
        1
    )


def test_prefers_longest_notice_and_allows_substituted_names():
    text = "Copyright Acme. All rights reserved. " + LICENSE_TEXTS[
        "BSD-3-Clause"
    ].replace("the copyright holder", "Acme Ltd")
    assert match_licenses([text, "Released under the", "MIT License, some say."])[
        0
    ] == ["BSD-3-Clause", None, None]


def test_similarity_is_the_cosine_of_tf_idf_vectors():
    templates = [
        ("A", "you may copy it and you may sell it"),
        ("B", "you may not sell it"),
        ("B", "keep it"),
    ]

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tf_idf(text):
        doc_freq = {
            term: len(
                {name for name, template in templates if term in count_terms(template)}
            )
            for term in count_terms(text)
        }
        weights = {
            term: count * (1 + math.log(3 / (doc_freq[term] + 1)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "you may copy it and you may not sell it"
    expected = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    assert match_licenses([text], templates, 0.1, whole=True) == (
        ["A"],
        pytest.approx([expected]),
    )


def test_files_inherit_from_nearest_license_file(spark):
    rows = [
        {"doc_id": None, "path": path, "text": text} for path, text, *_ in REPO_FILES
    ]
    files = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, path string, text string")
    )
    actual = (
        scan_licenses(files).select("path", "license", "found_in", "origin").collect()
    )
    origins = [
        "none" if name is None else "own" if source == path else "inherited"
        for path, _, name, source in REPO_FILES
    ]
    assert collect_sorted(actual) == collect_sorted(
        (path, *rest, origin) for (path, _, *rest), origin in zip(REPO_FILES, origins)
    )
    assert scan_licenses(files.limit(0)).isEmpty()


def test_distinguishes_license_versions_and_qualifiers():
    format_cc_notice = "This work is licensed under a Creative Commons Attribution-{} International License.".format
    expected = {
        format_cc_notice("NonCommercial-NoDerivatives 4.0"): "CC-BY-NC-ND-4.0",
        format_cc_notice("NonCommercial-ShareAlike 4.0"): "CC-BY-NC-SA-4.0",
        format_cc_notice("NonCommercial-NoDerivs 4.0"): "CC-BY-NC-ND-4.0",
        format_cc_notice("NonCommercial-NoDerivs 3.0"): "NOASSERTION",
        format_cc_notice("ShareAlike 3.0"): "NOASSERTION",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        APACHE.replace("2.0", "1.1"): "NOASSERTION",
        GNU_HEADER.format(
            title="Library General Public License", version=2
        ): "LGPL-2.0",
        GNU_HEADER.format(title="General Public License", version=4): "NOASSERTION",
        GNU_HEADER.format(
            title="Affero General Public License", version=2
        ): "NOASSERTION",
    }
    assert match_licenses(list(expected))[0] == list(expected.values())


@pytest.mark.parametrize("whole", [False, True])
def test_long_license_is_not_misclassified_as_embedded_notice(whole):
    embedded_notice = GNU_HEADER.format(title="General Public License", version=3)
    texts = [
        f"  {title.upper()}\n{generate_text(3, 900)}\n{embedded_notice} All Rights Reserved."
        for _, title in TITLES
    ]
    assert match_licenses(texts, whole=whole)[0] == [name for name, _ in TITLES]
    unknown_result = match_licenses(
        [f"Some Other License {generate_text(3, 900)} All Rights Reserved."],
        whole=whole,
    )[0]
    assert unknown_result == [None if whole else "LicenseRef-All-Rights-Reserved"]


def test_full_text_templates_from_directory_take_precedence_over_embedded_notices(
    tmp_path,
):
    (tmp_path / "Made-Up.txt").write_text(
        text := f"{generate_text(4, 200)} {MIT} {generate_text(5, 200)}"
    )
    edited_text = (
        f"Copyright Someone\n{text.replace(generate_text(5, 3), 'other words')}"
    )
    assert match_licenses(
        [edited_text], [*TEMPLATES, *read_templates(tmp_path)], whole=True
    )[0] == ["Made-Up"]


def test_scan_matches_brute_force_ancestor_lookup_on_random_tree(spark):
    rng, files = random.Random(9), {}
    for n in range(400):
        name = "LICENSE" if rng.random() < 0.08 else f"{n}.py"
        path = "/".join([*rng.choices(["a", "ab", "b"], k=rng.randint(1, 5)), name])
        files[path] = (
            rng.choice(TEMPLATES)
            if rng.random() < (0.8 if name == "LICENSE" else 0.2)
            else (None, "")
        )

    def resolve_license(path):
        candidate_paths = (
            "/".join([*path.split("/")[:depth], "LICENSE"])
            for depth in range(path.count("/"), -1, -1)
        )
        source = (
            path
            if files[path][0]
            else next(
                (candidate for candidate in candidate_paths if candidate in files), None
            )
        )
        return path, source and (files[source][0] or "NOASSERTION"), source

    rows = [
        {"path": path, "text": f"{generate_text(1, 9)} {notice} {generate_text(2, 9)}"}
        for path, (_, notice) in files.items()
    ]
    actual_df = scan_licenses(
        create_local_df(spark, rows, "doc_id long, path string, text string")
    )
    assert sorted(actual_df.select("path", "license", "found_in").collect()) == sorted(
        map(resolve_license, files)
    )
