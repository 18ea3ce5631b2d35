"""Tests that licenses are detected regardless of formatting and without false positives."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from obscube.llm import known_licenses, queries
from obscube.llm.full_licenses import FULL_TEXT_DIGESTS
from obscube.llm.licenses import EQUIVALENT_SPELLINGS, built_in_licenses, scan_licenses
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import documents, generate_prose

MIT = known_licenses._MIT
BSD_3 = known_licenses._BSD_3
APACHE = known_licenses._APACHE_HEADER
BSD_2 = known_licenses._BSD_2
RESERVED = "LicenseRef-All-Rights-Reserved"

# Debian's directory of published license texts, and a mapping from its file names to SPDX identifiers.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SYSTEM_NAMES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

# The copyright holders in these notices are fictitious.
CASES = [
    (
        f"MIT License\n\nCopyright (c) 2021 Some Project\n{MIT}",
        ["MIT"],
        "permissive",
        True,
    ),
    (
        textwrap.indent(textwrap.fill(MIT.upper(), 50), " * ").replace("\n", "\r\n"),
        ["MIT"],
        "permissive",
        True,
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        ["MIT"],
        "permissive",
        True,
    ),
    (
        "© 1999 Someone. All rights reserved.\n"
        + BSD_3.replace("holder or", "owner or").replace("\n2.", "\n(b)"),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (
        textwrap.indent(APACHE, "# ", lambda line: True) + "\nimport os\n",
        ["Apache-2.0"],
        "permissive",
        False,
    ),
    (
        f"Released under the MIT Licence\n{generate_prose(1)}",
        ["MIT"],
        "permissive",
        False,
    ),
    (
        f"{generate_prose(1)}\nCopyright 2020 Someone. Licensed under GPLv3 or later.",
        ["GPL-3.0-or-later"],
        "copyleft",
        False,
    ),
    (
        f"Licensed under CC BY-NC 4.0.\n{generate_prose(1)}\n// SPDX-License-Identifier: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
        False,
    ),
    (
        f"{generate_prose(1)}\nAll rights reserved.\nAll rights reserved.",
        [RESERVED],
        "restricted",
        False,
    ),
    (
        BSD_3.replace("the copyright holder", "Example & Sons, Ltd"),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (
        f"Copyright (c) 2001 Someone.\nAll rights reserved.\n{BSD_3}import os\n",
        ["BSD-3-Clause"],
        "permissive",
        False,
    ),
    (
        f"{generate_prose(1)}{BSD_2}{generate_prose(2)}{BSD_3}{generate_prose(3)}",
        ["BSD-2-Clause", "BSD-3-Clause"],
        "permissive",
        False,
    ),
    (BSD_3.replace("are permitted", "are forbidden") + "import os\n", [], None, False),
    (MIT.replace("free of charge", "for a fee"), [], None, False),
    ("This work is not licensed under the MIT License.", [], None, False),
    (
        f"{generate_prose(1)} Released under the MIT License. {generate_prose(2)}",
        [],
        None,
        False,
    ),
]


def normalise_lines_reference(text):
    for line in text.lower().split("\n"):
        line = re.sub(r"^(?:[^\w©(]|_)*", "", line)
        if re.match(
            r"copyright[ \t:]*(\(c\)|©|[0-9]{4}|[<\[{]y)|©|\(c\)[ \t]*[0-9]{4}", line
        ):
            line = re.search(
                "((all rights reserved|licen[sc]ed under|released under).*)?$", line
            )[0]
        line = "".join(
            filter(
                str.isalnum,
                re.sub(r"^\(?([0-9]{1,2}|[a-z])[.)][ \t]", "", line).replace(
                    "&", "and"
                ),
            )
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            line = line.replace(variant, canonical)
        yield line


def normalise_wording_reference(lines):
    wording = "".join(lines)
    if "beliable" in wording:
        for pattern in [
            "(neitherthenameof).{1,200}?(maybeusedto)",
            "(softwareisprovidedby).{1,200}?(asisandany)",
            "(softwareisprovidedasisand).{1,200}?(disclaims?allwarranties)",
            "(innoeventshall).{1,200}?(beliablefor)",
            "()(?:51franklin|59temple|675mass).{1,60}?[0-9]usa()",
        ]:
            wording = re.sub(pattern, r"\1\2", wording)
    return wording


def compute_reference_digest(lines):
    return hashlib.sha256(normalise_wording_reference(lines).encode()).hexdigest()


def test_scan_matches_brute_force_lookup_of_every_line_span(spark, corpus_dir):
    license_by_digest = {
        compute_reference_digest(normalise_lines_reference(text)): name
        for name, _, text in known_licenses.iter_known_texts()
    }
    license_by_digest |= {digest: name for name, *_, digest in FULL_TEXT_DIGESTS}

    def scan_brute_force(text):
        lines = list(normalise_lines_reference(text))
        span_digests = (
            compute_reference_digest(lines[start:stop])
            for stop in range(len(lines) + 1)
            for start in range(stop)
        )
        doc_digest = compute_reference_digest(lines)
        matches = (
            {license_by_digest[doc_digest]}
            if doc_digest in license_by_digest
            else {
                license_by_digest[digest]
                for digest in span_digests
                if digest in license_by_digest
            }
        )
        return sorted(matches - {RESERVED} or matches), doc_digest

    sample_texts = collect_column(
        queries.read_table(spark, corpus_dir, "documents").where("n_chars < 3000"),
        "text",
        "doc_id",
    )
    texts = [text for text, *_ in CASES] + sample_texts
    actual = collect_tuples(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "canonical_sha256"
    )
    assert actual == [
        (doc_id, *scan_brute_force(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_published_licenses_standalone_commented_and_embedded(spark):
    published_texts = {
        name: (SYSTEM_LICENSES / filename).read_text()
        for filename, name in SYSTEM_NAMES.items()
    }
    rows = [(name, text, True) for name, text in published_texts.items()]
    rows += [
        (name, textwrap.indent(text.upper(), "// ").replace("\n", "\r\n"), True)
        for name, text, _ in rows
    ]
    rows += [
        (name, f"{generate_prose(1)}\n{text}\n{generate_prose(2)}", False)
        for name, text in published_texts.items()
    ]
    rows += [
        (name, published_texts[name].partition("END OF TERMS")[0], True)
        for name in ("Apache-2.0", "GPL-3.0-only")
    ]
    gpl_with_old_address = re.sub(
        r"51 Franklin.*USA",
        "675 Mass Ave, Cambridge, MA 02139, USA",
        published_texts["GPL-2.0-only"],
    )
    rows.append(("GPL-2.0-only", gpl_with_old_address, True))
    actual = collect_tuples(
        scan_licenses(documents(spark, [text for _, text, _ in rows]))
    )
    for (name, _, is_full_match), (_, licenses, category, is_license_text, _) in zip(
        rows, actual, strict=True
    ):
        assert is_license_text == is_full_match and category != "restricted"
        assert licenses == [name] if is_full_match else name in licenses


def test_detects_reformatted_licenses_but_not_altered_terms(spark):
    report_df = scan_licenses(documents(spark, [text for text, *_ in CASES])).drop(
        "canonical_sha256"
    )
    assert collect_tuples(report_df) == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(CASES)
    ]


def test_each_built_in_text_matches_only_its_own_license(spark):
    licenses_df = built_in_licenses(spark).selectExpr("license as doc_id", "text")
    assert (
        scan_licenses(licenses_df)
        .where("licenses != array(doc_id) or not is_license_text")
        .take(3)
        == []
    )


def test_custom_licenses_replace_built_in_licenses(spark):
    rows = [
        ("Ours", "restricted", generate_prose(1)),
        ("Blank", "permissive", "..."),
        ("Null", None, None),
    ]
    licenses_df = make_df(spark, "license string, category string, text string", rows)
    report_df = scan_licenses(
        documents(spark, [generate_prose(1), MIT, ""]), licenses_df
    )
    assert collect_column(report_df, "licenses", "doc_id") == [["Ours"], [], []]


def test_sample_corpus_detections_match_license_mentions(spark, corpus_dir):
    report_df = queries.license_report(spark, corpus_dir)
    joined_df = report_df.join(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    flags_df = joined_df.selectExpr(
        "text rlike 'Licensed|License|rights reserved' as named",
        "size(licenses) > 0 as found",
    )
    assert (
        collect_tuples(flags_df.distinct()) == [(False, False), (True, True)]
        and joined_df.count() == 1000
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not [keyword for keyword in ("Python", "Arrow", "RDD") if keyword in plan]


def test_edge_case_rows_match_no_license_and_are_deduplicated(odd_docs):
    report_df = scan_licenses(odd_docs)
    assert collect_column(report_df, "doc_id") == collect_column(
        odd_docs.select("doc_id", "text").distinct(), "doc_id"
    )
    assert collect_tuples(report_df.drop("doc_id", "canonical_sha256").distinct()) == [
        ([], None, False)
    ]
    assert scan_licenses(odd_docs.limit(0)).collect() == []
