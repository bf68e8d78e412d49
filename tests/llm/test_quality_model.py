"""The quality model: chances as counted by hand, and held-out accuracy."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from relaydesk.llm.quality_model import (
    CODE_BITS, CODES, FREQUENT_WORDS, Smoothing, chances, distinct_grams, document_scores, drop_poor_documents, frequent_words, grams, judged_documents, model_words, packed, word_codes,
)
from relaydesk.llm.words import word_hashes

WORDS = "river stone market window garden letter winter morning captain village paper silver question answer between around under every little never".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def by_hand(trusted, documents):
    """Bits of each coded document, with counts in plain dictionaries."""
    tri = Counter(g for codes in trusted for g in zip([0, 0, *codes], [0, *codes], codes))
    bi = Counter((b, c) for _, b, c in tri)
    single = Counter(c for _, c in bi)

    def cut(counts):
        n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
        if not (n1 and n2 and n3):
            return [0, 0.5, 0.75, 0.9]
        y = n1 / (n1 + 2 * n2)
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return [0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(raw, 1))]

    def layer(counts, lower):
        by_context, cuts = defaultdict(dict), cut(counts)
        for gram, n in counts.items():
            by_context[gram[:-1]][gram[-1]] = n

        def p(gram):
            after = by_context.get(gram[:-1])
            if not after:
                return lower(gram[1:])
            n = after.get(gram[-1], 0)
            return (n - cuts[min(n, 3)] + sum(cuts[min(m, 3)] for m in after.values()) * lower(gram[1:])) / sum(after.values())

        return p

    p = layer(tri, layer(bi, layer({(w,): n for w, n in single.items()}, lambda _: 1 / CODES)))
    return [sum(-math.log2(p(g)) for g in zip([0, 0, *codes], [0, *codes], codes)) for codes in documents]


def test_scores_equal_those_counted_by_hand(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(WORDS[: 3 + i % 9]) for _ in range(rng.randint(1, 60))) for i in range(60)] + ["", "Unheard words, here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    ids = spark.range(40)
    got = {r["id"]: r for r in document_scores(docs, ids).collect()}
    frequent = frequent_words(docs)
    codes = [word_codes(model_words(pa.array([t])), frequent).tolist() for t in texts]
    for n, bits in enumerate(by_hand(codes[:40], codes)):
        assert got[n]["n_words"] == len(codes[n]) and abs(got[n]["bits"] - bits) <= 0.002 * bits


def test_every_document_counts_for_the_frequent_words(spark):
    rng = random.Random(3)
    names = [a + b + "ing" for a in "bcdfghklmnprstvwz" for b in ("and", "ell", "ist", "ord", "unt", "ack", "est", "ill", "omp", "ush")]
    # Each name is in two documents of many, and told from names with the same ending only if both are counted.
    texts = [f"the {name} {WORDS[i % 5]} {WORDS[i % 7]}" for i, name in enumerate(names)] * 2
    texts += [" ".join(rng.choice(WORDS) for _ in range(4)) for _ in range(6_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r["id"]: r["bits"] for r in document_scores(docs, spark.range(len(texts))).where(f"id < {len(names)}").collect()}
    codes = {word: n for n, word in enumerate(sorted(set(" ".join(texts).split())), 1)}
    trusted = [[codes[w] for w in t.split()] for t in texts]
    for n, bits in enumerate(by_hand(trusted, trusted[: len(names)])):
        assert abs(got[n] - bits) <= 0.002 * bits


def test_chances_after_any_context_add_up_to_one():
    rng = np.random.default_rng(1)
    found, counts = np.unique(grams(rng.integers(1, 9, 3000), np.array([3000])), return_counts=True)
    found, counts = found[found >> CODE_BITS & 7 == 5], counts[found >> CODE_BITS & 7 == 5]  # one middle word, as in a shard
    smooth = Smoothing(np.array([0, 0.4, 0.9, 1.2]), np.array([0, 0.5, 0.75, 0.9]), np.full(CODES, 1 / CODES))
    for context in [*np.unique(found >> CODE_BITS).tolist(), 77 << CODE_BITS | 5]:
        p = chances(found, counts, (context << CODE_BITS) + np.arange(CODES), smooth)
        assert abs(p.sum() - 1) < 1e-9 and p.min() > 0


def sentences(rng, n, words):
    """Text made up for the test: articles, adjectives, nouns and verbs in a fixed order."""
    return " ".join(rng.choice(words[k % len(words)]) for k in range(n))


ENGLISH = [["the", "a", "every"], ["old", "small", "grey", "quiet"], ["fox", "ship", "tree", "door"], ["sees", "meets", "finds"]]
CHINESE = [["我", "你", "他"], ["看", "吃", "买"], ["书", "饭", "鱼", "花"], ["。"]]


def test_trusted_words_in_random_order_are_rejected_in_any_script(spark):
    rng = random.Random(4)
    rows, ids = [], {"good": [], "shuffled": []}
    for lang, words, space in (("en", ENGLISH, " "), ("zh", CHINESE, "")):
        for i in range(200):
            text = sentences(rng, 240, words).split()
            for kind in ("good", "shuffled") if i >= 150 else ("good",):
                if kind == "shuffled":
                    rng.shuffle(text)
                elif i < 150:
                    kind = "trusted"
                ids.setdefault(kind, []).append(len(rows))
                rows.append((len(rows), space.join(text), lang))
    labels = spark.createDataFrame([(i, 1) for i in ids["trusted"]], "id long, quality int")
    kept = {r["id"] for r in judged_documents(spark.createDataFrame(rows, "id long, text string, lang string"), labels).where("kept").collect()}
    assert len(kept & set(ids["good"])) >= 97 and len(kept & set(ids["shuffled"])) <= 3


def corpus():
    rng = random.Random(2)
    good = [(i, prose(rng, rng.randint(20, 300)), "en") for i in range(300)]
    letters = "abcdefghijklmnopqrstuvwxyz0123456789#$ "
    bad = [(1000 + i, "".join(rng.choice(letters) for _ in range(rng.randint(300, 2000))), "en") for i in range(40)]
    return good, bad


def test_unlabelled_documents_are_told_apart(spark):
    good, bad = corpus()
    docs = spark.createDataFrame(good + bad + [(2000, None, "en"), (2001, "", None)], "id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(None, 1), (1, None), (5000, 1)], "id long, quality int")
    got = {r["id"]: r for r in judged_documents(docs, labels).collect()}
    held_out = [i for i, *_ in good if i >= 150]
    assert sum(got[i]["kept"] for i in held_out) >= 0.98 * len(held_out)
    assert not any(got[i]["kept"] for i, *_ in bad)
    assert (got[2000]["perplexity"], got[2000]["kept"], got[2001]["kept"]) == (None, False, False)


def test_all_trusted_documents_train_the_model_and_set_the_threshold(spark):
    good, _ = corpus()
    docs = spark.createDataFrame(good, "id long, text string, lang string")
    trusted = spark.range(150)
    judged = {r["id"]: r for r in judged_documents(docs, trusted.selectExpr("id", "1 AS quality")).collect()}
    by_all = {r["id"]: 2 ** (r["bits"] / r["n_words"]) for r in document_scores(docs, trusted).collect()}
    assert all(abs(judged[i]["perplexity"] - by_all[i]) <= 1e-6 * by_all[i] for i in range(150, 300))
    assert all(judged[i]["perplexity"] > by_all[i] for i in range(150))  # none is judged by its own words
    quantile = sorted(judged[i]["perplexity"] for i in range(150))[148]
    for r in judged.values():
        assert abs(r["threshold"] - quantile * 1.1 * (1 + 2 / r["n_words"] ** 0.5)) < 1e-6


def test_frequent_words_are_exact_where_many_are_about_as_frequent(spark):
    texts = [" ".join(f"w{n}" for n in range(9_000) if n % 7 < k) for k in range(1, 8)]
    got = frequent_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    counts = Counter(word_hashes(model_words(pa.array([" ".join(texts)]))).view(np.int64).tolist())
    assert got.view(np.int64).tolist() == sorted(counts, key=lambda w: (-counts[w], w))[: len(got)] and len(got) == FREQUENT_WORDS


def test_stage_keeps_clean_documents_and_their_columns(spark, scratch_dir):
    good, bad = corpus()
    spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = [(*r, "x") for r in good + bad] + [(None, good[0][1], None, "no id"), (*good[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, id string")
    left = drop_poor_documents(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert None in ids and ids.count(0) == 2
    assert not set(ids) & {i for i, *_ in bad}


def test_without_trusted_text_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some text", "en")], "id long, text string, lang string")
    no_labels = spark.createDataFrame([], "id long, quality int")
    assert [r["kept"] for r in judged_documents(docs, no_labels).collect()] == [True]
    assert judged_documents(docs.limit(0), no_labels).collect() == []


def test_the_trigrams_of_a_block_take_little_more_memory_than_the_distinct_ones():
    codes = np.tile(np.arange(1, 1001, dtype="<u2"), 4000)
    row = {"lengths": np.full(4000, 1000, "<i4").tobytes(), "codes": packed(codes), "n_codes": len(codes), "marks": None}
    tracemalloc.start()
    found = distinct_grams(row)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1000
    assert peak < 16 * len(codes)
