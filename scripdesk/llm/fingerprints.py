"""Merkle tree document fingerprints with four levels: root, sections, paragraphs and sentences.

A paragraph is one line of text. A section ends at a blank line, and also after about one in eight paragraphs, selected
by paragraph hash. With this content-defined chunking, an insertion changes one branch and leaves later branches
unchanged. Two roots are equal if and only if the texts are equal. Sentence hashes measure how much of an edited
paragraph is unchanged, which matters because a document may have only one paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from scripdesk.functions.columns import ColumnOrName, alias_columns, evaluate_once
from scripdesk.llm.expressions import let, null_to_empty

# A paragraph whose hex hash sorts below this threshold ends its section.
SECTION_END = "2"
# Matches the space after a period, exclamation mark or question mark.
SENTENCE_END_PATTERN = " (?<=[.!?] )"
HASH_LENGTH = 64


def fingerprint(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a Merkle ``tree`` for each input row. Null or empty text is one empty paragraph."""
    return documents.select(
        "doc_id", evaluate_once(build_merkle_tree("text")).alias("tree")
    )


def build_merkle_tree(text: ColumnOrName) -> Column:
    """Build a Merkle tree as a struct of the ``root`` hash and its ``sections``.

    A section has a ``hash``, the zero-based index of its ``first`` paragraph, and its ``paragraphs``. A paragraph
    and each of its ``sentences`` have a ``hash`` and a ``size``: the code point count plus one for the separator.
    """

    def build_leaf(sentence: Column) -> Column:
        return struct(
            *alias_columns(
                hash=_node_hash("sentence", sentence), size=length(sentence) + 1
            )
        )

    def build_paragraph(line: Column) -> Column:
        def build_node(leaves: Column) -> Column:
            return struct(
                *alias_columns(
                    hash=_parent_hash("paragraph", leaves),
                    size=length(line) + 1,
                    sentences=leaves,
                )
            )

        return let(transform(split(line, SENTENCE_END_PATTERN), build_leaf), build_node)

    def build_section(paragraphs: Column, start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        return struct(
            *alias_columns(
                hash=_parent_hash("section", children), first=start, paragraphs=children
            )
        )

    def split_into_sections(paragraphs: Column) -> Column:
        def is_section_end(end: Column) -> Column:
            return (
                (end == F.size(paragraphs))
                | (paragraphs[end - 1]["size"] == 1)
                | (paragraphs[end - 1]["hash"] < SECTION_END)
            )

        def split_at(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, i: build_section(
                    paragraphs, coalesce(get(ends, i - 1), lit(0)), end
                ),
            )

        return let(
            F.filter(sequence(lit(1), F.size(paragraphs)), is_section_end), split_at
        )

    def build_root(sections: Column) -> Column:
        return struct(
            *alias_columns(root=_parent_hash("document", sections), sections=sections)
        )

    return let(
        let(
            transform(split(null_to_empty(text), "\n"), build_paragraph),
            split_into_sections,
        ),
        build_root,
    )


def likeness(left: Column, right: Column) -> Column:
    """Compute the length-weighted Jaccard similarity of two trees' sentences, from 0 to 1.

    Each root counts as one extra character, so only identical texts score 1.
    """

    def get_node_keys(tree: Column) -> Column:
        return array_append(
            transform(_get_leaves(tree), to_key),
            to_key(struct(*alias_columns(hash=tree["root"], size="1"))),
        )

    def to_key(node: Column) -> Column:
        return concat(node["hash"], node["size"].cast("string"))

    def sum_sizes(keys: Column) -> Column:
        sizes = transform(
            keys, lambda key: substr(key, lit(HASH_LENGTH + 1)).cast("double")
        )
        return aggregate(sizes, lit(0.0), lambda acc, size: acc + size)

    def compute_jaccard(pair: Column) -> Column:
        return sum_sizes(array_intersect(pair[0], pair[1])) / sum_sizes(
            array_union(pair[0], pair[1])
        )

    return when(left["root"] == right["root"], 1.0).otherwise(
        let(array(get_node_keys(left), get_node_keys(right)), compute_jaccard)
    )


def find_first_edit(left: Column, right: Column) -> Column:
    """Descend both trees to find the zero-based index of the first differing paragraph. Return null if equal."""

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        matches = zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda x, y: x.eqNullSafe(y)
        )
        return array_position(matches, False).cast("int") - 1

    def find_edit_in_section(section_no: Column) -> Column:
        left_section = get(left["sections"], section_no)
        right_section = get(right["sections"], section_no)
        offset = find_first_mismatch(
            left_section["paragraphs"], right_section["paragraphs"]
        )
        return coalesce(
            left_section["first"] + offset,
            left_section["first"],
            right_section["first"],
        )

    return when(
        left["root"] != right["root"],
        let(
            find_first_mismatch(left["sections"], right["sections"]),
            find_edit_in_section,
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``fingerprint`` results and return the paragraphs present in only one version of a document.

    The output columns are ``doc_id``, ``change`` (``removed`` or ``added``), and the ``section_no`` and
    ``paragraph_no`` in that version. Only differing roots and their differing sections are expanded. Moved paragraphs
    are not reported. If a document is missing from one side or has a null id, all its paragraphs are reported.
    """

    def find_unmatched(old: DataFrame, new: DataFrame) -> list[DataFrame]:
        join_keys = ["doc_id", "hash"]
        return [
            left.join(right.select(*join_keys).distinct(), join_keys, "left_anti")
            for left, right in ((old, new), (new, old))
        ]

    def select_roots(trees: DataFrame) -> DataFrame:
        return trees.selectExpr("doc_id", "tree.root AS hash", "tree.sections")

    def explode_sections(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "doc_id", "posexplode(sections) AS (section_no, node)"
        ).select("*", "node.*")

    def explode_paragraphs(nodes: DataFrame) -> DataFrame:
        exploded = nodes.selectExpr(
            "doc_id",
            "section_no",
            "first",
            "posexplode(paragraphs.hash) AS (place, hash)",
        )
        return exploded.selectExpr(
            "doc_id", "section_no", "first + place AS paragraph_no", "hash"
        )

    sides = [before, after]
    for expand_level in (select_roots, explode_sections, explode_paragraphs):
        sides = find_unmatched(*map(expand_level, sides))
    removed, added = (
        side.withColumn("change", lit(change))
        for side, change in zip(sides, ("removed", "added"))
    )
    return removed.unionByName(added).select(
        "doc_id", "change", "section_no", "paragraph_no"
    )


def _get_leaves(tree: Column) -> Column:
    return flatten(flatten(tree["sections"]["paragraphs"])["sentences"])


def _parent_hash(level: str, children: Column) -> Column:
    return _node_hash(level, array_join(children["hash"], ""))


def _node_hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation, so that a paragraph cannot collide with a section."""
    return sha2(concat(lit(f"{level}:"), content), 256)
