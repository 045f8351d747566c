"""Merkle fingerprints of texts that show where two versions differ.

A text is a tree: sections parted by blank lines, paragraphs parted by line
breaks, and sentences. Each node's digest covers those of its children, so two
roots are equal only for equal texts, and where they differ the differing
branches lead to the edited sentences.

A fingerprint reads ``root:sections``, with ``/`` between sections, ``,``
between paragraphs and eight hexadecimal digits for each sentence.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored, texts


def _digest(parts: list[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The text's tree of digests, leaves shortened."""
    if not text:
        return _digest([]).hex() + ":"
    roots, shown = [], []
    for section in text.split("\n\n"):
        branches, leaves = [], []
        for paragraph in section.split("\n"):
            digests = [hashlib.blake2b(s.encode("utf-8", "surrogatepass"), digest_size=16).digest() for s in paragraph.split(". ")]
            branches.append(_digest(digests))
            leaves.append("".join([d[:4].hex() for d in digests]))
        roots.append(_digest(branches))
        shown.append(",".join(leaves))
    return _digest(roots).hex() + ":" + "/".join(shown)


def _leaves(print_: str) -> Counter:
    flat = print_.partition(":")[2].replace("/", "").replace(",", "")
    return Counter(flat[i : i + 8] for i in range(0, len(flat), 8))


def likeness(one: str, other: str) -> float:
    """The share of sentences that two fingerprints have in common, 0 to 1."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return 2 * sum((a & b).values()) / max(1, a.total() + b.total())


def differing(one: str, other: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers, from 0, whose branches differ."""
    if one[:32] == other[:32]:
        return []
    a, b = ([s.split(",") for s in x.partition(":")[2].split("/")] for x in (one, other))
    at = lambda tree, i, j: tree[i][j] if i < len(tree) and j < len(tree[i]) else None
    return [(i, j) for i in range(max(len(a), len(b))) for j in range(max(len(x[i]) if i < len(x) else 0 for x in (a, b))) if at(a, i, j) != at(b, i, j)]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
_NAMES = [f.split()[0] for f in _RESULT.split(", ")]


def _edited(doc: int, text: str, own: str, after: str, after_print: str) -> tuple:
    """A document's result, given its fingerprint and the next document with its own."""
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    edited_print = fingerprint(edited)
    return (doc, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, edited_print, likeness(own, edited_print), likeness(own, after_print))


def _inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a range with the one after it; then the first and the last text of the range."""
    part, first, last = TaskContext.get().partitionId(), None, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = (*_TYPES, pa.int32(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], [*_NAMES, "part", "first", "last"])

    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = fingerprint(text)
            if last is None:
                first = text
            else:
                rows.append((*_edited(*last, text, own), None, None, None))
            last = doc, text, own
        yield table(rows)
    if last is not None:
        yield table([(last[0], *[None] * (len(_TYPES) - 1), part, first, last[1])])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last document of each range with the first one of the next."""
    for batch in batches:
        rows = [_edited(doc, text, fingerprint(text), after, fingerprint(after)) for doc, text, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "last", "after")))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(_TYPES), _TYPES)], _NAMES)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    In the edited text the last half of the characters gives way to the first
    as many of the next document in descending order of doc_id; the last one is
    followed by the first. Null texts count as empty, whose fingerprint has no
    sentences. Repeated ids follow one another in the order of a hash of their
    texts; a single document follows itself; rows without a doc_id are left out.
    """
    prepared(docs.sparkSession)
    order = [F.desc("doc_id"), F.xxhash64("text")]
    found = stored(texts(docs).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_inside, f"{_RESULT}, part int, first string, last string"), "fingerprints")
    # one row for each range; only their numbers are put in order together
    ends = found.where("part IS NOT NULL")
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    seams = (ends.select("doc_id", "part", "last").join(ends.select("part", following.alias("next")), "part")
             .join(ends.select(F.col("part").alias("next"), F.col("first").alias("after")), "next"))
    return found.where("part IS NULL").select(*_NAMES).union(seams.select("doc_id", "last", "after").mapInArrow(_across, _RESULT))
