"""Fingerprint texts with a Merkle tree over sections, paragraphs and pieces.

Blank lines separate sections, line breaks separate paragraphs.  A paragraph's
node is the digest of its text, a section's that of its paragraphs, and the
root that of its sections, so equal roots mean equal texts, and where roots
differ only the branches with differing digests need a look.  Long paragraphs
are cut into pieces of a few characters whose short hashes tell how much of an
edited text is still there.  Everything is a column expression.

Defined results: a null text is an empty one; the likeness of equal texts is 1,
also if both are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a piece.
PIECE = 24

#: Bits kept of a piece's hash: six hexadecimal digits.
PIECE_MASK = 0xFFFFFF

#: Hexadecimal digits of a section's or paragraph's digest in the printed fingerprint.
PRINTED = 8


def tree(text: Column) -> Column:
    """Sections as (digest, paragraphs), with paragraphs as (digest, pieces)."""

    def paragraph(p: Column) -> Column:
        cut = F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
        pieces = F.transform(cut, lambda x: F.hash(x).bitwiseAND(F.lit(PIECE_MASK)))
        return F.struct(F.md5(p.cast("binary")).alias("digest"), pieces.alias("pieces"))

    def section(paragraphs: Column) -> Column:
        joined = F.concat_ws("", F.transform(paragraphs, lambda p: p["digest"]))
        return F.struct(F.md5(joined.cast("binary")).alias("digest"), paragraphs.alias("paragraphs"))

    parts = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph)
    )
    return F.transform(parts, section)


def root(nodes: Column) -> Column:
    """The digest that stands for the whole text."""
    return F.sha2(F.concat_ws("", F.transform(nodes, lambda s: s["digest"])).cast("binary"), 256)


def pieces(nodes: Column) -> Column:
    """The distinct hashes of all pieces of a tree."""
    return F.array_distinct(F.flatten(F.transform(nodes, lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["pieces"])))))


def printed(top: Column, nodes: Column) -> Column:
    """Root and tree as one string: root|section:paragraph=pieces,paragraph=pieces|section:..."""

    def paragraph(p: Column) -> Column:
        digits = F.transform(p["pieces"], lambda x: F.lpad(F.hex(x), 6, "0"))
        return F.concat(F.left(p["digest"], F.lit(PRINTED)), F.lit("="), F.concat_ws("", digits))

    sections = F.transform(
        nodes,
        lambda s: F.concat(
            F.left(s["digest"], F.lit(PRINTED)), F.lit(":"), F.concat_ws(",", F.transform(s["paragraphs"], paragraph))
        ),
    )
    return F.concat(top, F.lit("|"), F.concat_ws("|", sections))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the columns ``name`` (string), ``name_root``, ``name_tree`` and ``name_pieces``."""
    nodes = docs.withColumn(f"{name}_tree", tree(F.col(text)))
    keyed = nodes.withColumns(
        {f"{name}_root": root(F.col(f"{name}_tree")), f"{name}_pieces": pieces(F.col(f"{name}_tree"))}
    )
    return keyed.withColumn(name, printed(F.col(f"{name}_root"), F.col(f"{name}_tree")))


def likeness(a: str, b: str) -> Column:
    """Share of pieces that the fingerprints ``a`` and ``b`` have in common, from 0 to 1."""
    own, other = F.col(f"{a}_pieces"), F.col(f"{b}_pieces")
    common = F.size(F.array_intersect(own, other))
    share = F.coalesce(F.try_divide(2.0 * common, F.size(own) + F.size(other)), F.lit(0.0))
    return F.when(F.col(f"{a}_root") == F.col(f"{b}_root"), 1.0).otherwise(share)


def changed_paragraphs(a: str, b: str) -> Column:
    """Numbers (section, paragraph) of ``a`` whose text ``b`` lacks, found in differing sections only."""
    same_sections = F.transform(F.col(f"{b}_tree"), lambda s: s["digest"])
    there = F.flatten(F.transform(F.col(f"{b}_tree"), lambda s: F.transform(s["paragraphs"], lambda p: p["digest"])))

    def of_section(s: Column, i: Column) -> Column:
        numbered = F.transform(
            s["paragraphs"],
            lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), F.array_contains(there, p["digest"]).alias("kept")),
        )
        changed = F.filter(numbered, lambda x: ~x["kept"])
        none = F.filter(numbered, lambda x: F.lit(False))
        return F.when(F.array_contains(same_sections, s["digest"]), none).otherwise(changed)

    return F.transform(
        F.flatten(F.transform(F.col(f"{a}_tree"), of_section)),
        lambda x: F.struct(x["section"].alias("section"), x["paragraph"].alias("paragraph")),
    )
