from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from scripdesk.llm.fingerprints import (
    fingerprint,
    find_first_edit,
    likeness,
    locate_edits,
    build_merkle_tree,
)
from scripdesk.scratch import materialize
from tests.llm.corpora import assert_no_python_workers, make_corpus, make_edge_case_rows
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_tuples

LINES = [f"paragraph {number}" for number in range(60)]


def digest(level, content):
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def reference_paragraph_hash(paragraph):
    sentences = re.split("(?<=[.!?]) ", paragraph)
    return digest(
        "paragraph", "".join(digest("sentence", sentence) for sentence in sentences)
    )


def reference_section_hashes(paragraphs):
    sections = [""]
    for paragraph in paragraphs:
        sections[-1] += (paragraph_hash := reference_paragraph_hash(paragraph))
        if not paragraph or paragraph_hash[0] in "01":
            sections.append("")
    return [digest("section", section) for section in sections if section]


def reference_root_hash(text):
    return digest(
        "document", "".join(reference_section_hashes((text or "").split("\n")))
    )


def test_root_hashes_match_reference_merkle_tree(spark):
    trees_df = fingerprint(make_corpus(spark, make_edge_case_rows()))
    assert collect_sorted_tuples(trees_df, "doc_id", "tree.root") == sort_rows(
        (row[0], reference_root_hash(row[1])) for row in make_edge_case_rows()
    )
    assert_no_python_workers(get_executed_plan(trees_df))
    assert fingerprint(make_corpus(spark, [])).count() == 0


def test_computes_similarity_and_first_edit(spark):
    cases = [
        ("abc\ndefg", "abc\ndefg", 1.0, None),
        (None, "", 1.0, None),
        ("abc\ndefg", "abc\nxy", 4 / (4 + 5 + 3 + 2), 1),
        ("abc\ndefg", "defg\nabc", 9 / 11, 0),
        ("abc", "xyz", 0.0, 0),
        ("One. Two! Three", "One. Two! Six", 10 / (10 + 6 + 4 + 2), 0),
        ("One. Two.", "One.\nTwo.", 10 / 12, 0),
        ("One.", "One. ", 5 / 8, 0),
        *(
            ("\n".join(LINES), "\n".join(LINES[:prefix_length]), None, prefix_length)
            for prefix_length in range(1, 60)
        ),
        *(
            ("\n".join(LINES[:prefix_length]), "\n".join(LINES), None, prefix_length)
            for prefix_length in range(1, 60)
        ),
    ]
    pairs_df = make_df(spark, "a string, b string, likeness double, edit int", cases)
    trees_df = materialize(
        pairs_df.withColumns({name: build_merkle_tree(name) for name in "ab"}), "trees"
    )
    tree_cols = col("a"), col("b")
    result_df = trees_df.select(
        likeness(*tree_cols), find_first_edit(*tree_cols), "likeness", "edit"
    )
    for similarity, edit, expected_similarity, expected_edit in result_df.collect():
        assert edit == expected_edit
        assert (
            0 < similarity < 1
            if expected_similarity is None
            else similarity == pytest.approx(expected_similarity)
        )


def test_merkle_tree_diff_locates_edits(spark):
    edited_lines = [*LINES[:5], "inserted", *LINES[5:50], "rewritten", *LINES[51:]]
    before_df = fingerprint(
        make_corpus(
            spark, [(1, "\n".join(LINES)), (2, "same"), (2, "same"), (3, "gone")]
        )
    )
    after_df = fingerprint(
        make_corpus(spark, [(1, "\n".join(edited_lines)), (2, "same"), (None, None)])
    )
    assert collect_sorted_tuples(
        locate_edits(before_df, after_df), "doc_id", "change", "paragraph_no"
    ) == [
        (None, "added", 0),
        (1, "added", 5),
        (1, "added", 51),
        (1, "removed", 50),
        (3, "removed", 0),
    ]
    old_hashes, new_hashes = (
        set(df.filter("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (before_df, after_df)
    )
    # Paragraph 50 was a section boundary, so rewriting it also changes the next section. Other subtrees are unchanged.
    assert old_hashes - new_hashes == set(reference_section_hashes(LINES)) - set(
        reference_section_hashes(edited_lines)
    )
    assert reference_paragraph_hash(LINES[50])[0] in "01" and len(
        old_hashes - new_hashes
    ) == 3 < len(old_hashes)
