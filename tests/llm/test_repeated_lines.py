"""Repeated lines against a comparison of every line with every earlier one."""

import random

from pyspark.sql import functions as F

from relaydesk.llm.repeated_lines import character_counts, drop_repeated_lines, may_be_similar, repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        kind = rng.choice("idr")
        line = line[:at] + ("" if kind == "d" else rng.choice("abcü")) + line[at + (kind != "i") :]
    return line


def test_repeats_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(4)
    stock = ["".join(rng.choice("abcdefgh ü") for _ in range(rng.randint(20, 60))) + "." for _ in range(12)]
    docs = [(i, "\n".join(edited(rng, rng.choice(stock), rng.choice((0, 1, 2, 3))) for _ in range(rng.randint(1, 5)))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, " \n\t\n"), (53, "ok\nok\nno")]
    lines = [(d, k, line) for d, t in docs for k, line in enumerate((t or "").split("\n")) if line.strip()]
    expected = set()
    for n, (d, k, line) in enumerate(lines):
        for d0, k0, other in lines[:n]:
            if line == other or min(len(line), len(other)) >= 24 and distance(line, other) <= 2:
                expected.add((d, k, len(line), d0, k0))
                break
    got = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_taking_out_lines_keeps_every_document_and_column(spark):
    notice = "All rights reserved by the publisher of this page."
    body = "This sentence belongs to document number %s alone, %s, and it is long enough to outweigh the notice."
    rows = [
        (1, f"{body % ('one', 'first')}\n{notice}", 5, "a"),
        (2, f"{notice}\n{body % ('two hundred', 'second of them')}", 5, "b"),
        (3, notice, 5, None),
        (4, None, None, "c"),
        (None, "no id\nno id", 1, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _numbers string")
    left = drop_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns
    second = body % ("two hundred", "second of them")
    expected = [rows[0], (2, second, len(second), "b"), (3, "", 0, None), *rows[3:]]
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(expected, key=repr)


def test_only_a_near_copy_of_one_document_keeps_its_repeats(spark):
    rng = random.Random(7)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(12))
    one, two, three = ([line() for _ in range(8)] for _ in range(3))
    own, twice, notice = line(), line(), line()
    docs = [
        (1, [notice]),
        (2, [*one, notice]),
        (3, two),
        (4, three),
        (5, [*one[:3], *two[:3], own, *three[:3]]),
        (6, [twice] * 5),
        (7, [*one, notice]),
    ]
    frame = spark.createDataFrame([(d, "\n".join(x)) for d, x in docs], "doc_id long, text string")
    left = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(spark, frame, "").collect()}
    assert left == {1: [notice], 2: one, 3: two, 4: three, 5: [own], 6: [twice], 7: one}


def test_no_documents_have_no_repeats(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_character_counts_tell_copies_with_many_edits_apart_but_never_similar_lines(spark):
    rng = random.Random(8)
    line = "".join(rng.choice("etaonis rhldü") for _ in range(600))
    rows = [(edits, line, edited(rng, line, edits)) for edits in (1, 2) for _ in range(100)]
    rows += [(60, line, edited(rng, line, 20) + " nation" * 5) for _ in range(100)]
    rows += [(60, "s" * 130, "s" * 100), (2, "s" * 256, "s" * 255), (2, "s" * 127, "s" * 129)]
    frame = spark.createDataFrame(rows, "edits int, a string, b string")
    similar = may_be_similar(character_counts(F.col("a")), character_counts(F.col("b")))
    assert {(r["edits"], r["similar"]) for r in frame.select("edits", similar.alias("similar")).collect()} == {(1, True), (2, True), (60, False)}
