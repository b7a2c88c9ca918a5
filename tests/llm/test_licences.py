"""Test licence detection on modified licence texts. The copyright holders and added clauses are fictional."""

import textwrap
from pathlib import Path

import pytest

from claimtide.llm import jobs, licences
from claimtide.llm.licence_texts import (
    APACHE_NOTICE,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    ISC,
    MIT,
    MOZILLA_NOTICE,
    build_standard_digests,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_dict

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def scan_texts(spark, texts, column):
    results = collect_as_dict(
        licences.detect_licences(
            documents(spark, texts), build_standard_digests(spark)
        ),
        "doc_id",
        column,
    )
    return {text: results[doc_id] for doc_id, text in enumerate(texts)}


def test_digest_ignores_only_cosmetic_changes(spark):
    bsd_variant = (
        BSD_3_CLAUSE.replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
        .replace("1.", "*")
        .replace("2.", "(b)")
    )
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Example Ltd\r\n\r\n{MIT.upper()}": "MIT",
        textwrap.indent(
            textwrap.fill(MIT.replace("sublicense", "sub-licence"), 20), " * "
        ): "MIT",
        f"© Example\n{MIT.replace('The above ', 'The above' + chr(10))}".replace(
            '"', "”"
        ): "MIT",
        f"Copyright 1999-2004, Example\nAll rights reserved.\n\n{bsd_variant}": "BSD-3-Clause",
        BSD_2_CLAUSE: "BSD-2-Clause",
        "# Copyright [yyyy] [name]\n"
        + APACHE_NOTICE.replace("http:", "https:"): "Apache-2.0",
        "All rights reserved!": ALL_RIGHTS_RESERVED,
        APACHE_NOTICE.replace("Version 2.0", "Version 3.0"): None,
        MIT + "\nThe Software shall not be used on Sundays.": None,
        MIT.replace("without restriction", "with restriction"): None,
        MIT[:-30]: None,
    }
    assert scan_texts(spark, list(cases), "licence") == cases


def test_holder_name_may_vary_but_terms_must_match(spark):
    bsd, mit, isc = (" ".join(text.split()) for text in (BSD_3_CLAUSE, MIT, ISC))
    endorsement_clause = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    bsd_with_holder = bsd.replace(
        "the copyright holder nor", "Exämple, Inc. nor"
    ).replace("COPYRIGHT HOLDER", "REGENT")
    cases = {
        bsd_with_holder: "BSD-3-Clause",
        textwrap.fill(bsd_with_holder, 30): "BSD-3-Clause",
        bsd.replace(
            endorsement_clause, "The name of the author may not"
        ): "BSD-3-Clause",
        mit.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"): "MIT",
        isc.replace("THE AUTHOR", "EXAMPLE LTD").replace("and/or", "and"): "ISC",
        f"Copyright (c) 2020 Example Ltd. All rights reserved. {mit}": "MIT",
        f"Copyright (c) 2020 Example Ltd\n\n{BSD_2_CLAUSE}".replace(
            "\n", "\r"
        ): "BSD-2-Clause",
        bsd.replace(endorsement_clause, "The name of the author may"): None,
        bsd_with_holder.replace("Exämple, Inc.", prose(1, 60)): None,
        bsd_with_holder.replace("without specific", "with specific"): None,
    }
    assert len(cases) == 10 and scan_texts(spark, list(cases), "licence") == cases


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the system has no copies of the long licences"
)
def test_precomputed_digests_match_system_licence_files(spark):
    licence_by_file = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    }
    licence_by_file |= {
        name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    }
    licence_by_file |= {name: f"{name}.0-only" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    cases = {
        (SYSTEM_LICENCES / file).read_text(): licence
        for file, licence in licence_by_file.items()
    }
    cases |= {
        next(iter(cases)).partition(end_marker)[0]: "Apache-2.0"
        for end_marker in ("APPENDIX:", "END OF TERMS")
    }
    assert scan_texts(spark, list(cases), "licence") == cases


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    cases = {
        f"{prose(1, 200_000)}RELEASED UNDER THE MIT LICENCE\n// SPDX-License-Identifier: ISC": [
            "ISC",
            "MIT",
        ],
        f"Copyright 2021 Example\n{MOZILLA_NOTICE}\n \n{prose(2)}": ["MPL-2.0"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "CC-BY-NC-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        f"{prose(3)}Copyright 2021 Example. Licensed under the MIT License.": ["MIT"],
        f"{prose(3)}Copyright 2021 Example. Not licensed under the MIT License.": [],
        "This was never released under the MIT License.": [],
    }
    assert scan_texts(spark, list(cases), "notices") == cases


def test_handles_edge_case_documents_and_catalogues(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "ONE."),
        (None, "one"),
        (20, "Copyright (c) 2020"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    licence_rows = [
        ("B", "One"),
        ("A", "one!"),
        ("C", None),
        ("D", " "),
        (None, "two words"),
    ]
    known_digests = licences.compute_licence_digests(
        spark.createDataFrame(licence_rows, "licence string, text string")
    )
    actual = licences.detect_licences(docs, known_digests).selectExpr(
        "doc_id", "licence", "digest IS NULL"
    )
    expected = [
        (doc_id, "A" if doc_id in (4, None) else None, doc_id in (0, 1, 2, 3, 20))
        for doc_id in {doc_id for doc_id, _ in rows}
    ]
    assert_same_rows(actual.collect(), expected)
    assert licences.detect_licences(docs, known_digests.limit(0)).filter(
        "licence IS NULL"
    ).count() == len(expected)
    assert licences.detect_licences(docs.limit(0), known_digests).collect() == []


def test_loads_custom_licences_from_directory(spark, tmp_path):
    (tmp_path / "known").mkdir()
    (tmp_path / "known" / "Example-1.0.txt").write_text(prose(1))
    documents(spark, [prose(1).replace("\n", " "), prose(2)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.licence_scan(spark, str(tmp_path), f"{tmp_path}/known")
    assert collect_as_dict(actual, "doc_id", "licence") == {0: "Example-1.0", 1: None}


def test_job_notices_match_exact_line_search(spark, corpus):
    licence_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    rows = stored(corpus, "documents", "doc_id", "text")
    expected = {
        doc_id: [
            name for line, name in licence_by_line.items() if line in text.split("\n")
        ]
        for doc_id, text in rows
    }
    assert any(expected.values())
    assert (
        collect_as_dict(jobs.licence_scan(spark, corpus), "doc_id", "notices")
        == expected
    )
