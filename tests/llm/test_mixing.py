"""Source mixing against targets computed one source at a time."""

import random

from relaydesk.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes):
    """Target per source: 150% of all words by weights 5, 2, 1, none above twice its source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, target, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        rate = (total - sum(target.values())) / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if weight[s] * rate >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in over} or {s: weight[s] * rate for s in open_sources}
        open_sources = open_sources - over if over else set()
    return target


def corpus():
    rng = random.Random(9)
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "a", "b", "Z", "é", None])) for i in range(600)]
    return rows + [(601, None, "a"), (602, "long " * 3000, "b"), (603, "", "empty source")]


def test_each_source_comes_to_its_target(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = mixed_documents(docs).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = {}
    for i, _, s in rows:
        sizes[s] = sizes.get(s, 0) + size[i]
    target = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sizes[r["source"]])
        assert abs(r["target"] - target[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(mixed_documents(docs.repartition(7)).collect(), key=repr) == sorted(got, key=repr)


def test_mixed_corpus_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(*r, "x") for r in corpus()], "doc_id long, text string, source string, _copies string")
    mixed = mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert set(rows) <= set(docs.collect())
    words = sum(len(r["text"].split()) for r in rows)
    assert abs(words - 1.5 * sum(len((t or "").split()) for _, t, _ in corpus())) < 3100


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_documents(empty).collect() == []
    assert {r["taken"] for r in mixed_documents(spark.createDataFrame([(1, None, None)], empty.schema)).collect()} == {0}
