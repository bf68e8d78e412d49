"""Nearest vectors against the inner products of all pairs."""

import numpy as np

from relaydesk.llm.nearest_vectors import Polytopes, compared, nearest_vectors


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>")


def test_finds_nearly_all_true_neighbours_with_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(15, 32))
    x = centres[rng.integers(0, 15, 1500)] + 0.4 * rng.normal(size=(1500, 32))
    vectors = frame(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    got = nearest_vectors(vectors, vectors.where("id % 50 = 0"), 10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        assert abs(r["score"] - x[r["query_id"]] @ x[r["id"]]) < 1e-9
        found.setdefault(r["query_id"], []).append(r["id"])
    hits = 0
    for q in range(0, 1500, 50):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(found[q]))
        assert len(found[q]) == 10
    assert hits >= 0.9 * 300


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    rows = [(5, [1.0, 0.0]), (4, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (6, None), (7, []), (8, [0.0, 0.0]), (9, [None, 1.0]), (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]), (None, [1.0, 0.0])]
    got = nearest_vectors(frame(spark, rows), frame(spark, rows), 2).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 4, 1.0), (3, 2, 5, 1.0), (4, 1, 3, 1.0), (4, 2, 5, 1.0), (5, 1, 3, 1.0), (5, 2, 4, 1.0)]


def test_no_vectors_have_no_neighbours(spark):
    assert nearest_vectors(frame(spark, []), frame(spark, [])).collect() == []


def test_tiny_vectors_are_ranked_by_their_exact_scores(spark):
    x = np.random.default_rng(2).normal(size=(300, 16)) * 1e-7
    vectors = frame(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    got = nearest_vectors(vectors, vectors.where("id = 0"), 5).orderBy("rank").collect()
    assert [r["id"] for r in got] == [i for i in np.argsort(-(x @ x[0])).tolist() if i][:5]


def test_few_candidates_are_all_returned(spark):
    x = np.random.default_rng(3).normal(size=(15, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(99, [1.0, 2.0])]
    got = nearest_vectors(frame(spark, rows), frame(spark, rows), 20).collect()
    assert len(got) == 15 * 14
    assert {(r["query_id"], r["id"]) for r in got} == {(a, b) for a in range(15) for b in range(15) if a != b}


def test_a_very_common_vector_fills_the_ranks_with_its_smallest_ids(spark):
    common = [(i, [0.6, 0.8, 0.0]) for i in range(3000, 1000, -1)]
    vectors = frame(spark, common + [(1, [0.0, 0.0, 1.0]), (2, [0.6, 0.8, 0.1])])
    got = nearest_vectors(vectors, vectors.where("id in (2, 1001)"), 3, Polytopes(part_rows=8)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in got] == [(2, 1001), (2, 1002), (2, 1003), (1001, 2), (1001, 1002), (1001, 1003)]


def test_keys_get_deeper_so_that_they_hold_as_many_vectors_as_before():
    index = Polytopes()
    for rows in (10**4, 10**6, 10**8, 10**10):
        keys = np.prod(index.axes(64, rows))
        assert rows / keys <= 1.3 * index.key_rows and index.deeper_probes(index.axes(64, rows)) < keys / 10


def test_a_query_looks_up_few_keys_in_all():
    index = Polytopes()
    assert index.tables * index.deeper_probes(index.axes(64, 50_000)) <= 100


def test_only_vectors_that_reach_a_querys_bound_leave_a_comparison(spark):
    found = spark.createDataFrame([(i, [float(i), 1.0], 0, i % 3) for i in range(1, 31)], "id long, vector array<double>, axis int, part int")
    asking = spark.createDataFrame([(0, [1.0, 0.0], [0], part, 28.0) for part in range(3)], "id long, vector array<double>, axes array<int>, part int, least double")
    assert sorted(r["id"] for r in compared(found, asking, ["part"], 5).collect()) == [28, 29, 30]
