"""Fill-in-the-middle texts: cuts by rule, and exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from vigilflow.llm import fill_in_middle
from vigilflow.llm.fill_in_middle import Marks


def plain(key: int, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 80:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    pre, mid, suf = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return len(lines), "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_texts_are_cut_by_rule_and_restored(spark):
    texts = ["", "one line", "\n", "\n\n\n", "a\nb\nc", "é\n x\r\n😀\n", "holds <M> itself\nand more", "<P", "ends with <\n<S" * 5,
             "long " * 50_000 + "\n" + "line\n" * 50_000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(120)] + [(3, None, "x"), (3, "a\nb", "y"), (3, "a\nb", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    done = docs.select("doc_id", "text", fill_in_middle.transformed(F.col("text"), F.col("doc_id"), seed=7, changed=80).alias("t"))
    found = done.select("doc_id", "text", "t.*", fill_in_middle.restored(F.col("t.output"), F.col("t.form")).alias("back")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text or "")
        assert r.back == (r.text or "")


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc")], "doc_id long, text string")
    result = lambda df: df.select(fill_in_middle.transformed(F.col("text"), F.col("doc_id")).alias("t")).collect()
    assert result(docs)[0].t.n == 3
    assert result(docs.limit(0)) == []


@pytest.mark.parametrize("marks", [("<P>", "<S>", ""), ("aba", "<S>", "<M>"), ("<P>", "><S>", "<M>"), ("<P>", "<P>", "<M>")])
def test_ambiguous_marks_are_refused(marks):
    with pytest.raises(ValueError):
        Marks(*marks)
