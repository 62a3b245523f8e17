"""Test license detection on a synthetic source tree with fictional copyright holders."""

import itertools
import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from phoneshelf.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from phoneshelf.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm import corpus
from tests.support import collect_rows

FILES_SCHEMA = pa.schema({"path": pa.string(), "text": pa.string()})
CODE = "def area(width, height):\n    return width * height\n"
MIT_FILE = (
    f"MIT License\n\nCopyright (c) 2020 Acme\n\n{textwrap.fill(TEMPLATES['MIT'][-1])}\n"
)


def make_licensed_source(license_id: str) -> str:
    license_text = textwrap.fill(TEMPLATES[license_id][-1])
    notice = f"Copyright 2021 Acme Ltd.\nAll rights reserved.\n{license_text}"
    return f"{textwrap.indent(notice, '# ')}\n\n{CODE}"


def make_files_df(spark, rows):
    return spark.createDataFrame(corpus.to_arrow_table(rows, FILES_SCHEMA))


def test_detects_all_templates_and_wrapped_headers(spark):
    rows = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows += [(name, make_licensed_source(name)) for name in TEMPLATES]
    result = scan_licenses(make_files_df(spark, rows))
    assert not re.search("Python|Arrow|Pandas", corpus.get_final_plan(result))
    assert sorted(collect_rows(result.select("path", "license"))) == sorted(
        (n, n) for n, _ in rows
    )


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = {
        "A": ["red licence for red things"],
        "B": ["blue licence", "licence for all"],
    }
    passages = [
        "Licence for red, red things!",
        "blue licence for some",
        "licence " * 3 + "for all",
    ]

    def count_terms(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter([*tokens, *itertools.pairwise(tokens)])

    template_rows = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    doc_freq = Counter(term for _, text in template_rows for term in count_terms(text))

    def compute_normalized_tfidf(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(template_rows)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(passage):
        vector = compute_normalized_tfidf(passage)
        return max(
            (
                sum(
                    w * vector.get(t, 0) for t, w in compute_normalized_tfidf(x).items()
                ),
                n,
            )
            for n, x in template_rows
        )

    result = scan_licenses(
        make_files_df(spark, zip(passages, passages)), templates, min_cosine=0.1
    )
    assert {row.path: (row.cosine, row.license) for row in result.collect()} == {
        passage: pytest.approx(find_best_match(passage), abs=1e-6)
        for passage in passages
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_files_inherit_from_the_nearest_license_file(spark):
    tree = {
        "app/LICENSE": (MIT_FILE, "MIT", "license_file", "app/LICENSE"),
        "app/COPYING": ("Ask us.", UNRECOGNISED, "license_file", "app/COPYING"),
        "app/main.py": (CODE, "MIT", "inherited", "app/LICENSE"),
        "app/license.py": (CODE, "MIT", "inherited", "app/LICENSE"),
        "/app//./a/b/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/a/own.py": (
            make_licensed_source("GPL-2.0"),
            "GPL-2.0",
            "header",
            "app/a/own.py",
        ),
        "app/lib/Licence.md": (
            "ISC License",
            "ISC",
            "license_file",
            "app/lib/Licence.md",
        ),
        "app/lib/x/y.c": ("", "ISC", "inherited", "app/lib/Licence.md"),
        "app/library/z.c": (CODE, "MIT", "inherited", "app/LICENSE"),
        "app/closed/LICENSE": (
            None,
            UNRECOGNISED,
            "license_file",
            "app/closed/LICENSE",
        ),
        "app/closed/secret.c": (CODE, UNRECOGNISED, "inherited", "app/closed/LICENSE"),
        "application/main.py": (CODE, None, None, None),
        "diary.txt": (
            "My driving licence expired, so I asked for permission.",
            None,
            None,
            None,
        ),
    }
    result = scan_licenses(
        make_files_df(spark, [(path, text) for path, (text, *_) in tree.items()])
    )
    assert sorted(collect_rows(result.drop("cosine"))) == sorted(
        (path, *expected) for path, (_, *expected) in tree.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{corpus.make_text(0, sentences=20_000)}\r\nReleased under the MIT License.\r\nThe end."
    rows = [
        (None, None),
        (None, "ISC License"),
        ("", ""),
        ("LICENSE", "CC BY 4.0"),
        ("b", long_text),
    ]
    rows += [("c", "SPDX-License-Identifier: MPL-2.0")] * 2
    result = scan_licenses(corpus.with_colliding_columns(make_files_df(spark, rows)))
    corpus.assert_extra_columns_preserved(result, {"license"})
    assert collect_rows(
        result.select("path", "license").orderBy("path", "license")
    ) == [
        (None, None),
        (None, "ISC"),
        ("", "CC-BY-4.0"),
        ("LICENSE", "CC-BY-4.0"),
        ("b", "MIT"),
        *[("c", "MPL-2.0")] * 2,
    ]
    assert collect_rows(scan_licenses(make_files_df(spark, []))) == []


def test_detects_license_notices_in_sample_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    result = scan_licenses(documents, path_column="doc_id")
    detected = dict(collect_rows(result.select("doc_id", "license")))
    assert set(detected.values()) == {None, *license_by_phrase.values()}
    for doc_id, text in collect_rows(documents.select("doc_id", "text")):
        assert detected[doc_id] in (
            [name for phrase, name in license_by_phrase.items() if phrase in text]
            or [None]
        )
