"""Near-duplicate groups and repeated passages against comparisons of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from relaydesk.llm.near_duplicates import Banding, drop_near_duplicates, near_duplicate_groups
from relaydesk.llm.repeated_passages import all_repeated_passages, repeated_passages, repeated_runs

VOCABULARY = [a + b for a in "bdfgklmnprst" for b in ("ala", "eno", "iru", "osti", "ump")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets, percent):
    """{id: smallest id it is connected with} over links of the given similarity."""
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    order = sorted(sets)
    for k, a in enumerate(order):
        for b in order[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: find(i) for i in sets}


def prose(rng, n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = rng.choice(VOCABULARY) + "x"
    return words


def documents_with_copies():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "two words", "Two  WORDS", "two wordS x", "É é", "é É"]
    for _ in range(25):
        base = prose(rng, rng.randint(30, 400))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5, 8):
            texts.append("\n".join(edited(rng, base, min(edits, len(base)))).upper())
    rng.shuffle(texts)
    return [(10 + 3 * i, t) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = documents_with_copies()
    sets = {i: shingles(t) for i, t in rows}
    got = near_duplicate_groups(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r["id"]: r["component_id"] for r in got} == smallest_reachable(sets, 85)


def test_a_large_group_of_different_near_copies_is_found_whole(spark):
    rng = random.Random(8)
    base = prose(rng, 300)
    rows = [(i, " ".join(edited(rng, base, 1))) for i in range(900)] + [(i, " ".join(prose(rng, 50))) for i in range(900, 950)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: 0 if i < 900 else i for i, _ in rows}


def test_a_very_long_text_is_one_document(spark):
    words = " ".join(prose(random.Random(2), 300_000))
    got = near_duplicate_groups(spark.createDataFrame([(1, words), (2, words + " end"), (3, "end")], "id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in got} == {1: 1, 2: 1, 3: 3}


def test_no_rows_give_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "id long, text string")).collect() == []


def test_comparison_stops_only_when_a_link_is_very_unlikely():
    layout = Banding()
    steps = layout.least_matches()
    assert [n for n, _ in steps] == [20, 40, 60, 80, 100]
    assert all(least < layout.threshold * n for n, least in steps)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(prose(random.Random(3), 60))
    rows = [(1, text, "a", 1), (2, text, "b", 2), (3, "something else", None, 3), (None, text, "c", 4), (4, None, "d", 5), (3, "something else", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, id int")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=repr) == sorted([r for r in docs.collect() if r["doc_id"] != 2], key=repr)


def test_a_copy_just_over_four_fifths_alike_goes(spark):
    words = prose(random.Random(4), 200)
    other = [w + "x" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]
    a, b = shingles(" ".join(words)), shingles(" ".join(other))
    assert 0.8 < len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_repeated_passages_equal_a_comparison_of_all_paragraphs(spark):
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (30, 60, 120)]
    docs = [(0, None), (1, ""), (2, "short line\nshort line")]
    for i in range(3, 40):
        lines = [" ".join(prose(rng, rng.randint(5, 80))) for _ in range(3)]
        lines.insert(rng.randint(0, 3), " ".join(edited(rng, rng.choice(shared), rng.choice((0, 0, 1, 2)))))
        docs.append((i, "\n".join(lines)))
    paragraphs = {(d, k): line for d, t in docs for k, line in enumerate((t or "").split("\n")) if len(line.split()) >= 25}
    first = smallest_reachable({place: shingles(line) for place, line in paragraphs.items()}, 80)
    groups = list(first.values())
    expected = {(*p, *f, groups.count(f), p != f) for p, f in first.items() if groups.count(f) > 1}
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("places", F.lit("kept apart"))
    got = repeated_passages(frame).drop("n_words").collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("text", [None, "one short line"])
def test_documents_without_paragraphs_have_no_repeats(spark, text):
    assert repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect() == []


def test_runs_equal_a_comparison_of_all_word_windows(spark):
    rng = random.Random(9)
    shared = [prose(rng, n) for n in (24, 25, 50, 90)]
    docs = [(0, None), (1, ""), (2, "la " * 40), (None, " ".join(shared[2]))]
    for i in range(3, 40):
        words = prose(rng, rng.randint(0, 60)) + rng.choice(shared) + prose(rng, rng.randint(0, 60))
        docs.append((i, "".join(w + rng.choice((" ", " ", "\n", " \n\n")) for w in words)))
    places = {}
    for d, t in docs:
        words = (t or "").split()
        for k in range(len(words) - 24):
            places.setdefault(tuple(words[k : k + 25]), []).append((-1 if d is None else d, k))
    covered = {(d, k + j, (d, k) != min(at)) for at in places.values() if len(at) > 1 for d, k in at for j in range(25)}
    got = set()
    for r in repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        text = next(t for d, t in docs if d == r["doc_id"])
        start = len(" ".join(text.split("\n")[: r["line_number"]]).split()) + r["line_word"]
        got |= {(-1 if r["doc_id"] is None else r["doc_id"], start + j, r["removed"]) for j in range(r["n_words"])}
    assert got == covered


def test_passages_inside_longer_lines_and_across_short_ones_are_found(spark):
    rng = random.Random(10)
    passage = prose(rng, 50)
    inside = " ".join(prose(rng, 200) + passage + prose(rng, 200))
    wrapped = "\n".join(" ".join(passage[i : i + 10]) for i in range(0, 50, 10))
    docs = [(1, inside), (2, "A heading\n" + wrapped + "\nThe end"), (3, " ".join(prose(rng, 300)))]
    got = all_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line_number"], r["line_word"], r["n_words"], r["first_doc_id"], r["removed"]) for r in got) == [
        (1, 0, 200, 50, 1, False),
        (2, 1, 0, 50, 1, True),
    ]
