from __future__ import annotations

import pytest

from scripdesk.llm.licences import scan_licences, train_licence_model
from tests.llm.corpora import (
    assert_no_python_workers,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan

# Synthetic paragraphs, all worded differently from the training examples.
HELD_OUT = {
    "The code is made available under the MIT licence.": ["mit"],
    "All files here are licensed under the Apache License 2.0 by their owners.": [
        "apache"
    ],
    "This program is distributed under the GNU General Public License, version 2.": [
        "gpl"
    ],
    "The library is released under the terms of the GNU Lesser General Public License.": [
        "lgpl"
    ],
    "Our photos are licensed under CC BY-NC 4.0": ["cc-by-nc"],
    "Content is available under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "Copyright 2031 Example Ltd. All rights reserved.": ["proprietary"],
    f"{generate_text(1, 25)} Released under the Mozilla Public License. {generate_text(2, 25)}".replace(
        "\n", " "
    ): [
        "mpl"
    ],
    "Licensed under the BSD License.\nplain words\nALL RIGHTS RESERVED": [
        "bsd",
        "proprietary",
    ],
    "He lost his license under the new rules.": [],
    "Ich gehe mit dem Hund spazieren.": [],
    "Licensed under the Frobnitz Community Terms.": [],
    "The general opened the public library.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        make_corpus(
            spark,
            [(n, generate_text(n, 50)) for n in range(200)] + make_edge_case_rows(),
        ),
        max_background=150,
    )


def test_classifies_held_out_notices_without_false_positives(spark, model):
    scanned_df = scan_licences(make_corpus(spark, enumerate(HELD_OUT)), model)
    assert_no_python_workers(get_executed_plan(scanned_df))
    rows = sorted(scanned_df.collect())
    assert [
        [notice.family for notice in row.notices if notice.confirmed] for row in rows
    ] == list(HELD_OUT.values())
    assert [notice.paragraph_no for notice in rows[8].notices] == [0, 2]


def test_detects_notice_at_end_of_long_text_and_none_in_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(0, 40_000) + "\nReleased under the MIT License."),
    ]
    scanned_rows = scan_licences(make_corpus(spark, rows), model).collect()
    assert len(scanned_rows) == len(rows)
    assert [
        (row.doc_id, notice.family) for row in scanned_rows for notice in row.notices
    ] == [(1, "mit")]


def test_empty_table(spark):
    assert (
        scan_licences(
            make_corpus(spark, []), train_licence_model(make_corpus(spark, []))
        ).count()
        == 0
    )
