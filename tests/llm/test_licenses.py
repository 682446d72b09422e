"""Tests that licence detection ignores formatting differences but rejects modified terms."""

import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_rows, make_df, collect_tuples
from tillhouse.llm.known_licenses import LICENSE_TEXTS, read_licenses
from tillhouse.llm.licenses import scan_licenses

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_full_license_texts(spark):
    # The copyright holders are fictitious.
    texts = [
        f"MIT Licence\r\n\r\nCopyright (c) 2021 Ana Ejemplo\r\n\r\n{MIT.upper()}",
        textwrap.indent(f"© Example Ltd\n{textwrap.fill(MIT, 20)}", " * "),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        f"Copyright 1999-2004, Example\nAll rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}",
        MIT.replace("without\nrestriction", "with restriction"),
        f"{MIT}\nExcept for commercial use.",
    ]
    result = scan_licenses(make_documents_df(spark, list(enumerate(texts)))).select(
        "doc_id", "license_id"
    )
    assert_rows(
        result, list(enumerate(["MIT", "MIT", "MIT", "BSD-3-Clause", None, None]))
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    names = ("Apache-2.0", "GPL-3", "MPL-2.0")
    apache, gpl, mpl = ((SYSTEM_LICENSES / name).read_text() for name in names)
    # The copyright holder is fictitious.
    texts = [
        apache.replace("[yyyy] [name of copyright owner]", "2020 Example Ltd"),
        apache[: apache.index("APPENDIX")],
        gpl.replace("https:", "http:").replace("\n", "\r\n"),
        textwrap.indent(mpl.upper(), "# "),
        apache.replace("royalty-free", "royalty-bearing"),
    ]
    result = scan_licenses(make_documents_df(spark, list(enumerate(texts)))).select(
        "doc_id", "license_id"
    )
    assert_rows(
        result,
        list(enumerate(["Apache-2.0", "Apache-2.0", "GPL-3.0", "MPL-2.0", None])),
    )


def test_detects_notices_on_standalone_lines(spark, cluster_like):
    texts = [
        "A story.\nReleased under the MIT licence!\n// SPDX-License-Identifier: Apache-2.0",
        "A photo.\nAll rights reserved.",
        "It was never released under the MIT License.",
    ]
    result = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    assert_rows(
        result.select("doc_id", "license_id", "licenses", "has_license"),
        [
            (0, None, ("Apache-2.0", "MIT"), True),
            (1, None, ("LicenseRef-All-Rights-Reserved",), True),
            (2, None, (), False),
        ],
    )


def test_custom_licenses_with_duplicate_and_empty_texts(spark, tmp_path):
    for name, text in {
        "B": "Use it well.",
        "A": "USE IT,\nWELL",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_documents_df(spark, [(1, "use it well"), (2, "")])
    result = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    assert_rows(result.select("doc_id", "license_id"), [(1, "A"), (2, None)])


def test_edge_case_rows_and_empty_tables(spark):
    rows = make_edge_case_rows()
    result = scan_licenses(make_documents_df(spark, rows))
    assert_rows(
        result.select("doc_id", "has_license"),
        [(doc_id, False) for doc_id, _ in set(rows)],
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert collect_tuples(scan_licenses(make_documents_df(spark, []))) == []
    empty_licenses_df = make_df(spark, "license_id string, text string", [])
    assert (
        scan_licenses(make_documents_df(spark, [(1, MIT)]), empty_licenses_df)
        .first()
        .licenses
        == []
    )
