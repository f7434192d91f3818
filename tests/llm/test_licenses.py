import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchflow.llm.license_texts import LONG_LICENSE_DIGESTS, iter_license_texts
from matchflow.llm.licenses import (
    canonical_digest,
    default_catalogue,
    read_catalogue,
    scan_licenses,
)
from matchflow.llm.queries import stated_licenses
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def get_license_text(license_id):
    return next(
        text for known_id, text in iter_license_texts() if known_id == license_id
    )


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(text, 57), " * ")


def test_matching_tolerates_only_cosmetic_changes(spark):
    # The copyright holders are fictitious.
    british_mit = (
        get_license_text("MIT")
        .replace("sublicense", "sub-licence")
        .replace('"', "“")
        .upper()
    )
    bulleted_bsd = (
        get_license_text("BSD-3-Clause").replace("1. ", "(a) ").replace("2. ", "* ")
    )
    copyright_notice = "Copyright (c) 1999 Jo Example\r\nAll rights reserved.\r\n"
    gpl_header = format_as_comment(get_license_text("GPL-3.0-or-later"))
    cases = [
        (
            f"The MIT Licence (MIT)\n\n© 2020 Example Ltd\n\n{british_mit}",
            True,
            ["MIT"],
        ),
        (
            format_as_comment(get_license_text("ISC").replace(" AND ", " & ")),
            True,
            ["ISC"],
        ),
        (
            copyright_notice + bulleted_bsd.replace("HOLDER OR", "OWNER OR"),
            True,
            ["BSD-3-Clause"],
        ),
        (get_license_text("MIT").replace("free of charge", "for a fee"), False, []),
        (get_license_text("MIT") + "The Software shall be used for Good.", False, []),
        (f"/*\n{gpl_header}\n */\nint x;", False, ["GPL-3.0-or-later"]),
        (
            f"{generate_text(1, 30)}\n// SPDX-License-Identifier: MPL-2.0",
            False,
            ["MPL-2.0"],
        ),
        ("Text.\nCopyright 2021 Jo. Released under the MIT License.", False, ["MIT"]),
        ("It is not released under the MIT License.", False, []),
        ("\n".join(NOTICES), False, sorted(NOTICES.values())),
    ]
    result = scan_licenses(
        create_text_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert_same_rows(
        result.drop("digest"), [(i, *case[1:]) for i, case in enumerate(cases)]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    cases = []
    for license_id in dict(LONG_LICENSE_DIGESTS):
        names = (license_id, license_id.removesuffix(".0"), license_id.split("-")[0])
        text = next(
            filter(Path.exists, (SYSTEM_LICENSES / name for name in names))
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# ")
        cases += [(variant, [license_id]) for variant in (text, terms, commented)]
        cases.append((text.replace(" not ", " "), None))
    result = scan_licenses(
        create_text_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    expected = [(i, licenses) for i, (_, licenses) in enumerate(cases) if licenses]
    assert_same_rows(
        result.filter("is_license_text").select("doc_id", "licenses"), expected
    )


def test_catalogue_has_no_digest_collisions(spark):
    by_digest = default_catalogue(spark).groupBy(canonical_digest(F.col("text")))
    assert (
        by_digest.agg(F.count_distinct("license_id").alias("ids"))
        .filter("ids > 1")
        .isEmpty()
    )


def test_scans_edge_case_rows_with_file_based_catalogue(spark, tmp_path, as_if_large):
    files = {
        "Long-1.0.txt": generate_text("long", 60_000),
        "A": generate_text("twice", 70),
        "Blank.txt": "--",
    }
    for name, text in (files | {"B.txt": files["A"].upper()}).items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    corpus = with_conflicting_columns(
        create_text_df(spark, EDGE_CASE_ROWS), "digest", "license_id", "licenses"
    )
    result = scan_licenses(corpus, read_catalogue(spark, str(tmp_path)))
    licenses_by_doc = {905: ["Long-1.0"], 906: ["A", "B"]}
    expected = [
        (doc_id, licenses_by_doc.get(doc_id, [])) for doc_id, _ in set(EDGE_CASE_ROWS)
    ]
    assert_same_rows(result.select("doc_id", "licenses"), expected)


def test_handles_empty_tables(spark):
    empty_catalogue = default_catalogue(spark).limit(0)
    assert scan_licenses(create_text_df(spark, []), empty_catalogue).count() == 0
    result = scan_licenses(
        create_text_df(spark, [(1, get_license_text("MIT"))]), empty_catalogue
    )
    assert collect_rows(result.select("licenses")) == [([],)]


def test_stated_licenses_match_notice_lines(spark, data_dir):
    expected = [
        (
            d["doc_id"],
            ",".join(sorted(map(NOTICES.get, NOTICES.keys() & d["text"].split("\n")))),
        )
        for d in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        stated_licenses(spark, data_dir).select("doc_id", "licenses"), expected
    )
