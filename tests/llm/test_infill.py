"""Texts rearranged for infilling: against slices of the text, and back to the exact text."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from revlens.llm import infill

DOCS = "doc_id long, text string, n long, form string, output string"


def expected(doc_id, text):
    """Form and output by slicing the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    # Made-up texts: empty, one character, broken sentinels at every cut, several bytes a character.
    texts = [None, "", "x", "é", "<P", "P>", "<<<", "a<P>b", "<S><M>", "🙂é́\n" * 5, "<P" * 9, "M><" * 9, "word " * 200_000]
    rows = [(i, text, 7, "x", "y") for i, text in enumerate(texts * 12)] + [(None, "no id", 7, "x", "y"), (3, "é", 7, "x", "y")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = infill.original_texts(infill.fill_in_middle(docs)).collect()
    wanted = sorted((str(i), len(t or ""), *expected(i, t), t or "") for i, t, *_ in rows)
    assert sorted((str(r["doc_id"]), r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["text"]) for r in found) == wanted
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_blocks_change_places():
    buffer = bytearray(b"..abcXY..")
    infill.exchange(buffer, 2, 5, 7)
    assert buffer == b"..XYabc.."
    infill.exchange(buffer, 2, 4, 7)
    assert buffer == b"..abcXY.."


def test_report_digests(spark):
    docs = spark.createDataFrame([(5, "some made-up text"), (6, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in infill.infill_report(docs).collect()}
    for i, text in ((5, "some made-up text"), (6, "")):
        output = expected(i, text)[3]
        assert rows[i]["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert rows[i]["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert infill.infill_report(docs.where(F.lit(False))).count() == 0
