"""Tests for license detection. The copyright holders and the custom license are fictional."""

from __future__ import annotations

import hashlib
import re
import textwrap
from pathlib import Path

import pyspark
import pytest

from newsloom.llm import licenses, queries
from newsloom.llm.license_catalog import ALL_RIGHTS_RESERVED, MIT, iter_license_texts
from tests.llm.corpus import (
    make_documents_df,
    read_column_by_key,
    generate_text,
    with_ignored_rows,
)
from tests.support import data_dir, collect_dicts, collect_tuples

BSD = next(text for spdx, text in iter_license_texts() if spdx == "BSD-3-Clause")
BSD_REFORMATTED = (
    BSD.replace("HOLDER OR", "OWNER OR")
    .replace("1. ", "* ")
    .replace("2. ", "(b) ")
    .replace("\n", "\r\n")
)
BSD_WITH_HOLDER = (
    BSD.replace("the copyright holder nor", "Example, Inc. nor")
    .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE, INC.")
    .replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "EXAMPLE,\nINC.")
)

# Location of the long license texts on Debian-based systems, and the SPDX identifier of each file.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-3": "LGPL-3.0",
    "MPL-2.0": "MPL-2.0",
}

CASES = {
    1: (f"MIT License\n\nCopyright (c) 2024 Ada Example\n\n{MIT}", "MIT", "text"),
    2: (
        textwrap.indent(
            textwrap.fill(MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"), 40), " * "
        ),
        "MIT",
        "text",
    ),
    3: (f"© Example Ltd. {' '.join(MIT.split())}", "MIT", "text"),
    4: (
        f"Copyright 1999 Example\r\nAll rights reserved.{BSD_REFORMATTED}",
        "BSD-3-Clause",
        "text",
    ),
    5: (BSD.replace("are permitted", "are not permitted"), None, None),
    6: (
        f"{generate_text(0, 9)}\n\n{BSD.replace('\n\n', '\n')}\n{generate_text(1, 9)}",
        "BSD-3-Clause",
        "paragraph",
    ),
    7: (
        f"{generate_text(2, 300_000)}\nLicenced under CC BY-NC 4.0\nAll rights reserved.",
        "CC-BY-NC-4.0",
        "line",
    ),
    8: (
        "Text.\nThis work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        "line",
    ),
    9: ("It is not released under the MIT License.", None, None),
    10: (
        "Text.\nCopyright 2020 Example. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
    11: (
        "Released under the MIT License.\n// SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "line",
    ),
    12: (None, None, None),
    13: (" \n...", None, None),
    14: (BSD_WITH_HOLDER, "BSD-3-Clause", "text"),
    15: (BSD_WITH_HOLDER.replace("without specific", "with or without"), None, None),
    16: (f"Copyright The Example Authors\n\n{MIT}", "MIT", "text"),
    17: (
        f"Copyright 2020 Example\nAll rights reserved.\n{BSD.replace('must retain', 'should keep')}",
        None,
        None,
    ),
    18: (
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */\nint a;",
        "GPL-2.0-only",
        "line",
    ),
    19: (
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0+\na = b or c",
        "Apache-2.0",
        "line",
    ),
    20: ("Released under\nmitigating circumstances, he left.", None, None),
    21: (Path(pyspark.__file__).read_text(encoding="utf-8"), "Apache-2.0", "passage"),
}


@pytest.fixture(scope="module")
def result(spark):
    return licenses.detect_licenses(
        make_documents_df(
            spark,
            with_ignored_rows({doc_id: case[0] for doc_id, case in CASES.items()}),
        )
    )


@pytest.fixture(scope="module")
def scanned(result):
    rows = collect_dicts(result)
    assert len(rows) == len(CASES)
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("doc_id", CASES)
def test_matches_only_complete_license_texts_regardless_of_formatting(scanned, doc_id):
    assert (scanned[doc_id]["license"], scanned[doc_id]["scope"]) == CASES[doc_id][1:]


def test_all_licenses_are_listed_and_blank_texts_share_a_digest(scanned):
    assert scanned[11]["licenses"] == ["Apache-2.0", "MIT"]
    assert scanned[19]["licenses"] == ["Apache-2.0", "GPL-2.0-or-later", "MIT"]
    assert scanned[12]["licenses"] == []
    assert (
        scanned[12]["text_digest"]
        == scanned[13]["text_digest"]
        == hashlib.sha256(b"").hexdigest()
    )


def test_lookup_uses_hash_join_without_python_udfs(result, capsys):
    result.explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan
    assert not [
        operator for operator in ("Python", "Arrow", "Pandas") if operator in plan
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no copies of the long licences"
)
def test_long_licenses_match_when_respelled_or_missing_appendix_but_not_when_reworded(
    spark,
):
    cases = []
    for name, spdx in LONG_LICENSES.items():
        text = (SYSTEM_LICENSES / name).read_text()
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        respelled = textwrap.indent(text.replace("License", "LICENCE"), "# ").replace(
            "\n", "\r\n"
        )
        cases += [
            (text, spdx),
            (without_appendix, spdx),
            (respelled, spdx),
            (text.replace(" not ", " ", 1), None),
        ]
    result_df = licenses.detect_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    ).where("scope = 'text'")
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, spdx) for doc_id, (_, spdx) in enumerate(cases) if spdx
    ]


def test_detects_every_license_in_file_header_under_heading_and_after_undated_copyright(
    spark,
):
    texts = {
        spdx: text
        for spdx, text in sorted(iter_license_texts(), key=lambda entry: len(entry[1]))
    }
    del texts[ALL_RIGHTS_RESERVED]
    entries = [*texts.items(), ("BSD-3-Clause", BSD_WITH_HOLDER)]
    if SYSTEM_LICENSES.is_dir():
        entries += [
            (spdx, (SYSTEM_LICENSES / name).read_text())
            for name, spdx in LONG_LICENSES.items()
        ]
    cases = []
    for spdx, text in entries:
        wrapped = (
            text
            if len(text) > 2000
            else "\n\n".join(
                textwrap.fill(paragraph, 30) for paragraph in text.split("\n\n")
            )
        )
        header = textwrap.indent(
            f"Copyright (c) 2020 Example\nAll rights reserved.\n\n{wrapped}", "# ", bool
        )
        cases += [
            (f"#!/bin/python\n{header}\nimport os\n", spdx),
            (f"# Tool\n\n## Licence\n{text}\n\n## Use", spdx),
        ]
        cases += [(f"Copyright The Example Authors\n{text}", spdx)]
    result_df = licenses.detect_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, spdx) for doc_id, (_, spdx) in enumerate(cases)
    ]


def test_query_matches_line_by_line_comparison(spark):
    def normalize(text):
        return re.sub(
            r"[\W_]", "", re.sub(r"^copyright .*?(?=all rights|$)", "", text.lower())
        )

    spdx_by_text = {normalize(text): spdx for spdx, text in iter_license_texts()}
    expected = []
    for doc_id, text in sorted(read_column_by_key("documents").items()):
        matches = {
            spdx_by_text[line]
            for line in map(normalize, text.splitlines())
            if line in spdx_by_text
        }
        expected.append((doc_id, sorted(matches - {ALL_RIGHTS_RESERVED} or matches)))
    assert sum(bool(matches) for _, matches in expected) > 10
    assert (
        collect_tuples(
            queries.license_scan(spark, data_dir("sf0.01")), "doc_id", "licenses"
        )
        == expected
    )


def test_reads_custom_catalog_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\nThe organisation authorises any use."
    )
    (tmp_path / "Blank.txt").write_text("Copyright 2001 Example")
    catalog = licenses.read_catalog(spark, str(tmp_path))
    docs = make_documents_df(
        spark, [(1, "The Organization\nauthorizes any use!"), (2, "")]
    )
    assert collect_tuples(
        licenses.detect_licenses(docs, catalog), "doc_id", "license"
    ) == [(1, "House-1.0"), (2, None)]
    assert (
        collect_tuples(licenses.detect_licenses(make_documents_df(spark, []), catalog))
        == []
    )
