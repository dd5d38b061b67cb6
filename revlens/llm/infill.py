"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut twice; its middle moves behind the suffix, and sentinels mark the parts.
The bytes of a text stand in one buffer, where two neighbouring blocks change places by three
reversals: each on its own, then both together.  The same rotation, applied to the
result, brings the text back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
INFILL_PERCENT = 90  # of the documents are rearranged
SPM_PERCENT = 20  # of those have their suffix first


def exchange(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Let the blocks [start, cut) and [cut, stop) of the buffer change places, in place."""
    for a, b in ((start, cut), (cut, stop), (start, stop)):
        block = buffer[a:b]
        block.reverse()
        buffer[a:b] = block


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two bytes, in the given form: prefix, suffix, middle or suffix, prefix, middle."""
    if form == PLAIN:
        return text
    buffer = bytearray(text)
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if form == SPM else middle, suffix, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` made ``output`` from."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == SPM:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(sentinel)
        del buffer[place : place + len(sentinel)]
    return bytes(buffer)


def choose(doc_id: int | None, text: str, seed: int) -> tuple[str, int, int]:
    """Form and both cuts, in code points, of a document; they depend on its id and length alone."""
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[8 * i : 8 * i + 8], 16) for i in range(4))
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    marked = any(s.decode() in text for s in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or h3 % 100 >= INFILL_PERCENT:
        return PLAIN, first, second
    return (SPM if h4 % 100 < SPM_PERCENT else PSM), first, second


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as a training text for infilling: doc_id, ``n`` (code points
    of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` or ``spm`` by the order of prefix, suffix and middle.  It is ``plain``, the text
    as it is, for one document in ten, for empty and null texts and for those that hold a sentinel
    themselves; both counts are null then.  Rows that share an id and a text give equal rows, and a row
    without an id is cut as one whose id is empty.  An empty table gives an empty result."""
    kinds = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def row(doc_id: int | None, text: str) -> tuple:
        form, a, b = choose(doc_id, text, seed)
        first = len(text[:a].encode())
        output = rearranged(text.encode(), first, first + len(text[a:b].encode()), form)
        return doc_id, len(text), form, *((None, None) if form == PLAIN else (a, b - a)), output

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                rows = [row(i, text or "") for i, text in zip(*(c.to_pylist() for c in piece.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(change, kinds)


def original_texts(infilled: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with their ``text``, rebuilt from form and output alone."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "output"):
                texts = [restored(o.encode(), form) for form, o in zip(piece.column("form").to_pylist(), piece.column("output").to_pylist())]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.string())], [*piece.schema.names, "text"])

    return infilled.mapInArrow(change, StructType([*infilled.schema.fields, StructField("text", StringType())]))


def infill_report(docs: DataFrame) -> DataFrame:
    """What :func:`fill_in_middle` makes of each document, with digests of the output and of the text
    that it is turned back into."""
    both = original_texts(fill_in_middle(docs))
    return both.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    )
