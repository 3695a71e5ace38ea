"""Recognising and inheriting licences. The files and their authors are made up for the tests."""

import math
from collections import Counter
from itertools import pairwise
from random import Random
from textwrap import fill

import pytest

from rootward.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXT,
    NOTICE,
    LicenseTemplate,
    build_standard_templates,
)
from rootward.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

FILES_SCHEMA = "doc_id long, path string, text string"

NOTICES = {
    "Released under the MIT Licence.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
    "/* SPDX-License-Identifier: GPL-3.0-or-later */": "GPL-3.0-or-later",
    "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->": "MIT OR Apache-2.0",
    "Apache License, Version 1.1": "Apache-1.1",
    "CC BY-NC 2.0": "CC-BY-NC-2.0",
    "CC0 1.0 Universal": "CC0-1.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "The baker lost a driving license and asked the public for permission to walk.": None,
}
HEADERS = {
    "/* Copyright 2031 A. Nobody. All rights reserved.\n"
    + fill(
        text.replace("following", "below"),
        70,
        initial_indent=" * ",
        subsequent_indent=" * ",
    )
    + "\n */\nint main() { return 0; }": spdx
    for spdx, template_type, text in build_standard_templates()
    if template_type == FULL_TEXT
}
LICENSE_TEXTS = {
    spdx: text
    for spdx, template_type, text in build_standard_templates()
    if template_type == FULL_TEXT
}
BSD_WITH_NAMED_HOLDER = LICENSE_TEXTS["BSD-3-Clause"].replace(
    "the copyright holder", "Quill and Lantern Ltd"
)
LICENSE_FILES = {
    BSD_WITH_NAMED_HOLDER: "BSD-3-Clause",
    f"{BSD_WITH_NAMED_HOLDER}\n\nBundled code:\n{LICENSE_TEXTS['GPL-3.0']}\n\n{LICENSE_TEXTS['Apache-2.0']}": "BSD-3-Clause",
    f"{LICENSE_TEXTS['ISC']}\n\n{LICENSE_TEXTS['MIT']}": "ISC",
    f"{LICENSE_TEXTS['MIT']}\n\n{LICENSE_TEXTS['ISC']}": "MIT",
    f"Our logo is licensed under CC BY 4.0.\n{LICENSE_TEXTS['MIT']}": "MIT",
    "Released under the ISC License.\n" * 500: "ISC",
}
FILE_TREE = {
    "repo/LICENSE": ("MIT License", "MIT", None),
    "repo/src/deep/a.py": ("print(1)", "MIT", "repo"),
    "./repo//src/b.py": (None, "MIT", "repo"),
    "repo/src/license.py": ("# Licensed under CC BY 4.0", "CC-BY-4.0", None),
    "repo/vendor/COPYING.txt": ("ISC License", "ISC", None),
    "repo/vendor/LICENSE-APACHE": ("Apache License, Version 2.0", "Apache-2.0", None),
    "repo/vendor/lib/c.py": ("", "Apache-2.0", "repo/vendor"),
    "repo/vendored/d.py": ("", "MIT", "repo"),
    "repo/secret/License.md": ("Ask us first.", UNRECOGNISED, "repo/secret"),
    "repo/secret/e.py": ("", UNRECOGNISED, "repo/secret"),
    "other/f.py": ("", None, None),
    None: ("no path", None, None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        *(
            f"{generate_prose(40, notice)}\n{notice}\n{generate_prose(9, 1)}"
            for notice in NOTICES
        ),
        *HEADERS,
        *LICENSE_FILES,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(50_000, 0)}. Released under the MIT License.",
    ]
    rows = [(doc_id, f"loose/{doc_id}", text) for doc_id, text in enumerate(texts)]
    rows += [(None, path, text) for path, (text, *_) in FILE_TREE.items()] * 2
    return scan_licenses(documents(spark, rows, FILES_SCHEMA)).collect()


def test_detects_notices_and_headers_anywhere_in_text(scanned):
    detected = [
        row.detected for row in sorted(row for row in scanned if row.doc_id is not None)
    ]
    assert detected == [
        *NOTICES.values(),
        *HEADERS.values(),
        *LICENSE_FILES.values(),
        *[None] * len(EDGE_CASE_TEXTS),
        "MIT",
    ]
    assert all(
        0.7 <= row.cosine <= 1 if row.detected else row.cosine is None
        for row in scanned
    )


def test_files_inherit_from_nearest_license_file(scanned):
    rows = [
        (row.path, row.license, row.inherited_from)
        for row in scanned
        if row.doc_id is None
    ]
    assert len(rows) == 2 * len(FILE_TREE)
    assert set(rows) == {
        (path, *expected) for path, (_, *expected) in FILE_TREE.items()
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "LICENSE", "MIT License"), (2, "a/b/c", "")]]
)
def test_root_license_applies_to_all_files(spark, rows):
    assert [
        row.license
        for row in scan_licenses(documents(spark, rows, FILES_SCHEMA)).collect()
    ] == ["MIT"] * len(rows)


def test_long_license_is_compared_without_truncation(spark):
    long_licenses = {
        name: f"The {name} license.\n{fill(generate_prose(2000, name), 60)}"
        for name in ("Long", "Other")
    }
    templates = [
        *(
            LicenseTemplate(name, FULL_TEXT, text)
            for name, text in long_licenses.items()
        ),
        *build_standard_templates(),
    ]
    texts = [
        long_licenses["Long"],
        f"{long_licenses['Other']}\n{long_licenses['Long']}",
        f"{fill(LICENSE_TEXTS['MIT'], 16)}\n{long_licenses['Long']}",
    ]
    rows = sorted(
        scan_licenses(
            documents(spark, zip(range(3), "abc", texts), FILES_SCHEMA), templates
        ).collect()
    )
    assert [row.detected for row in rows] == ["Long", "Other", "MIT"] and rows[
        0
    ].cosine == 1


def test_cosine_similarity_and_inheritance_match_reference_on_random_trees(spark):
    rng = Random(0)
    vocabulary = "free copy share sell keep name change pay".split()
    license_filenames = [
        "LICENSE",
        "LICENSE-2.0.txt",
        "LICENSE.MIT",
        "MIT-LICENSE",
        "COPYING.LESSER",
        "mit-licence.md",
    ]
    other_filenames = [
        "license.py",
        "LICENSE_check.js",
        "driving-license.txt",
        "notes.txt",
        "a.c",
        "b.c",
    ] * 4

    def generate_sentence():
        return " ".join(["license", *rng.choices(vocabulary, k=rng.randint(2, 9))])

    def generate_directory():
        return [f"top{rng.randrange(25)}", *rng.choices("ab", k=rng.randrange(4))]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf_vector(text):
        doc_freq = Counter(
            term for template in templates for term in count_terms(template.text)
        )
        idf = {
            term: math.log((1 + len(templates)) / (1 + doc_freq[term])) + 0.1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text):
        text_vector = compute_tfidf_vector(text)
        template_vectors = {
            template.license: compute_tfidf_vector(template.text)
            for template in templates
        }
        cosines = {
            name: sum(w * vector[term] for term, w in text_vector.items())
            for name, vector in template_vectors.items()
        }
        return min(
            (
                (-round(cosine, 6), name)
                for name, cosine in cosines.items()
                if cosine >= 0.45
            ),
            default=None,
        )

    templates = [
        LicenseTemplate(f"L{index}", NOTICE, generate_sentence()) for index in range(8)
    ]
    files = [
        (
            generate_directory(),
            rng.choice(license_filenames + other_filenames),
            generate_sentence(),
        )
        for _ in range(400)
    ]
    rows = [
        (doc_id, "/".join([*folders, name]), text)
        for doc_id, (folders, name, text) in enumerate(files)
    ]
    actual = sorted(
        scan_licenses(
            documents(spark, rows, FILES_SCHEMA), templates, min_cosine=0.45
        ).collect()
    )
    for row, (folders, _, text) in zip(actual, files, strict=True):
        direct_match = find_best_match(text)
        inherited = (None, None)
        for ancestor in (folders[:depth] for depth in range(len(folders) + 1)):
            if matches := [
                find_best_match(content)
                for parent, name, content in files
                if parent == ancestor and name in license_filenames
            ]:
                inherited = min(filter(None, matches), default=(0, UNRECOGNISED))[
                    1
                ], "/".join(ancestor)
        assert (row.license, row.inherited_from) == (
            (direct_match[1], None) if direct_match else inherited
        )
        assert row.cosine == (
            direct_match and pytest.approx(-direct_match[0], abs=2e-6)
        )
    assert (
        len(
            {
                (row.cosine is None, row.license is None, row.license == UNRECOGNISED)
                for row in actual
            }
        )
        == 4
    )
