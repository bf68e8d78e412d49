import hashlib

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relaydesk.llm.fill_in_middle import Rewriting, fill_in_middle, original_text, unit_marks

UNIT = regex.compile(r"[A-Za-z]+|[^A-Za-z]", regex.DOTALL)
TEXTS = [
    "", None, "a", " ", "word", "two words", "Zürich äöü x", "zz{`[@AZaz", "日本語 text 😀😀 end", "\n\t a  b\r\n", "0123456789" * 7,
    "a <P> marker", "x<S>", "<M", "<<<P", "ab" * 5000 + "é" + "c" * 9, "😀" * 300, "\x00a\x7fb", "é", "aé", "a,b;c " * 900,
]


def expected(doc_id, text, how):
    """One document at a time, with a regular expression and string slices."""
    text = text or ""
    digest = hashlib.sha256(f"{how.seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= how.percent_rewritten:
        return (doc_id, n, "plain", None, None, text)
    one, two = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, one), (one, two), (two, n)))
    if h[3] % 100 < how.percent_suffix_first:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("how", [Rewriting(), Rewriting(seed=7, percent_rewritten=100, percent_suffix_first=50), Rewriting(percent_rewritten=0)])
def test_equals_cutting_one_document_at_a_time(spark, how):
    rows = [(n, TEXTS[n % len(TEXTS)]) for n in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("clash")).withColumn("n", F.lit("clash"))
    rewritten = fill_in_middle(df.union(df.where("doc_id < 5")), how)
    got = sorted(map(tuple, rewritten.collect()), key=lambda r: r[0])
    assert got == sorted((expected(i, t, how) for i, t in rows + rows[:5]), key=lambda r: r[0])
    restored = rewritten.select("doc_id", original_text(F.col("output"), F.col("form")).alias("text")).collect()
    assert all(r.text == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in restored)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aZ@[`{ é"), st.characters(codec="utf-8"))), max_size=6))
def test_every_unit_is_found_in_its_place(texts):
    parts = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, parts)])
    marks, characters = unit_marks(np.frombuffer(b"".join(parts), np.uint8), offsets)
    ends, n = [], 0
    for text, start in zip(texts, offsets.tolist()):
        assert characters.upto(np.array([start])) == n
        n += len(text)
        for unit in UNIT.findall(text):
            start += len(unit.encode())
            ends.append(start)
    if ends:
        assert marks.end_of(np.arange(1, len(ends) + 1)).tolist() == ends
        assert marks.upto(np.array(ends)).tolist() == list(range(1, len(ends) + 1))


def test_empty_table_and_missing_id(spark):
    df = spark.createDataFrame([(None, "some text here")], "doc_id long, text string")
    assert fill_in_middle(df.limit(0)).count() == 0
    row = fill_in_middle(df, Rewriting(percent_rewritten=100)).select("doc_id", original_text(F.col("output"), F.col("form"))).first()
    assert tuple(row) == (None, "some text here")
