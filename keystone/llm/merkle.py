"""Document fingerprints: a Merkle tree over paragraphs and sections.

A text is cut into paragraphs at line and sentence ends, and within long
sentences after every 48 characters.  Sixteen paragraphs form a section.  A
section's hash covers its paragraphs' hashes, and the root covers the sections'
hashes.  Equal roots mean equal texts; sections that differ, and the paragraphs
under them, show where an edit lies.

Everything is a column expression, so fingerprints need no shuffle.  A null or
empty text has one empty paragraph and the same fingerprint as any other empty
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = r"[^\n.!?]{0,47}[\n.!?]+\s*|[^\n.!?]{1,48}"
SECTION_SIZE = 16


def paragraphs(text: Column) -> Column:
    """The consecutive paragraphs of a text; joined, they are the text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))


def merkle_tree(text: Column) -> Column:
    """The tree as ``struct<root string, sections array<bigint>, paragraphs array<bigint>>``."""
    leaves = F.transform(paragraphs(text), lambda p: F.xxhash64(p))
    return F.transform(F.array(leaves), _tree_over)[0]


def _tree_over(leaves: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(leaves), F.lit(SECTION_SIZE))
    sections = F.transform(firsts, lambda i: F.xxhash64(F.slice(leaves, i, F.lit(SECTION_SIZE))))
    root = F.transform(F.array(sections), lambda s: F.struct(
        F.md5(F.array_join(s.cast("array<string>"), " ")).alias("root"), s.alias("sections"), leaves.alias("paragraphs")
    ))
    return root[0]


def fingerprint(tree: Column) -> Column:
    """A tree as text: the root, then the low 24 bits of each paragraph's hash."""
    short = F.transform(tree["paragraphs"], lambda p: F.lower(F.hex(p.bitwiseAND(0xFFFFFF))))
    return F.concat(tree["root"], F.lit(":"), F.array_join(short, "."))


def likeness(a: Column, b: Column) -> Column:
    """Share of common paragraphs, from 0 to 1, in the larger of two trees; 1 if the roots are equal."""
    ours, theirs = F.array_distinct(a["paragraphs"]), F.array_distinct(b["paragraphs"])
    common = F.size(F.array_intersect(ours, theirs)) / F.greatest(F.size(ours), F.size(theirs))
    return F.when(a["root"] == b["root"], 1.0).otherwise(common)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Indexes, from 0, of the paragraphs of ``a`` that ``b`` lacks, looked up only under sections that ``b`` lacks."""
    sections = F.filter(
        F.sequence(F.lit(0), F.size(a["sections"]) - 1),
        lambda i: ~F.array_contains(b["sections"], F.element_at(a["sections"], i + 1)),
    )
    places = F.flatten(F.transform(sections, lambda i: F.sequence(
        i * SECTION_SIZE, F.least((i + 1) * SECTION_SIZE, F.size(a["paragraphs"])) - 1
    )))
    return F.filter(places, lambda i: ~F.array_contains(b["paragraphs"], F.element_at(a["paragraphs"], i + 1)))
