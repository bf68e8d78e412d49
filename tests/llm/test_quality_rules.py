"""Document measures and verdicts against counts made one text at a time."""

import random
import re
from collections import Counter

from relaydesk.llm.quality_rules import judged_by_rules

COMMON = "the of and to in is it was for on with as at by".split()
RARE = [a + b + c for a in ("har", "mel", "sto", "vin") for b in ("ba", "de", "li", "no", "ru") for c in ("nce", "ster", "ting", "low")]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def prose(rng, n):
    return " ".join(rng.choice(COMMON) if rng.random() < 0.45 else rng.choice(RARE) for _ in range(n)) + "."


def test_measures_equal_counts_of_each_text(spark):
    rng = random.Random(1)
    texts = [None, "", " \x0b\x0c\x85   é#", "a b c a b c", "a a a a a", "x\n\nx\n x\nx ", "😀 " * 60]
    texts += ["\n".join(rng.choice(["a b c d", "a b", "$ % c d a b", "", " "]) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    texts += [prose(rng, 80), prose(rng, 40)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, words string")
    got = judged_by_rules(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in got] == [measures(t) for t in texts]
    assert not any(r["kept"] for r in got if r["base_failed"])


def test_texts_unlike_their_language_fail_and_others_pass(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, rng.randint(60, 400)), "en") for i in range(200)]
    codes = [(1000 + i, " ".join(f"{rng.randrange(10**6)}|{rng.randrange(10**4)}" for _ in range(150)), "en") for i in range(5)]
    lists = [(2000 + i, " ".join(rng.choice(RARE) for _ in range(300)), "en") for i in range(5)]
    got = {r["doc_id"]: r["kept"] for r in judged_by_rules(spark.createDataFrame(good + codes + lists, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i, *_ in good)
    assert not any(got[i] for i, *_ in codes + lists)


def test_no_documents_have_no_verdicts(spark):
    assert judged_by_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_longer_words_are_compared_too(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 300), "en") for i in range(200)]
    # Made up for the test: as many short words as the others, but longer ones that nobody else uses.
    strange = [(1000 + i, " ".join(w[::-1] if w in RARE else w for w in prose(rng, 300).split()), "en") for i in range(5)]
    got = {r["doc_id"]: r["kept"] for r in judged_by_rules(spark.createDataFrame(good + strange, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i, *_ in good) and not any(got[i] for i, *_ in strange)
