import random
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relaydesk.llm.packing import pack_documents, pack_texts, piece_lengths
from relaydesk.llm.word_pieces import encoded_documents


def packed_rows(spark, docs, tasks, capacity):
    df = spark.createDataFrame(docs, "doc_id long, token_ids array<int>").repartition(tasks).withColumn("offset", F.lit("clash"))
    return pack_documents(df, capacity, end_id=1).collect()


def check(docs, rows, capacity):
    """Each document is whole again, each sequence gapless; returns the sequences' lengths."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = list(struct.unpack(f"<{len(r.token_bytes) // 4}I", r.token_bytes))
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    assert documents.keys() == dict(docs).keys()
    for doc_id, tokens in docs:
        joined = []
        for start, ids, doc_tokens in sorted(documents[doc_id]):
            assert start == len(joined) and ids and doc_tokens == len(tokens or []) + 1
            joined += ids
        assert joined == [*(tokens or []), 1]
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
        lengths.append(end)
    return lengths


@pytest.mark.parametrize("tasks", [1, 7])
@pytest.mark.parametrize("capacity", [64, 2048])
def test_documents_come_back_whole_and_little_is_padded(spark, tasks, capacity):
    draw = random.Random(3)
    sizes = [0, 1, 2, capacity - 2, capacity - 1, capacity, 3 * capacity - 1, 40_000] + [int(draw.paretovariate(1) * 20) % 9000 for _ in range(400)]
    docs = [(n, [draw.randrange(49408) for _ in range(size)]) for n, size in enumerate(sizes)] + [(9999, None)]
    lengths = check(docs, packed_rows(spark, docs, tasks, capacity), capacity)
    padding = sum(capacity - n for n in lengths if n & (n - 1))
    assert padding < 0.03 * sum(lengths) if capacity == 64 else padding < 0.005 * sum(lengths)


def test_few_documents_need_no_padding(spark):
    docs = [(1, [5] * 700), (2, [6] * 41), (3, [])]
    lengths = check(docs, packed_rows(spark, docs, 1, 2048), 2048)
    assert all(n & (n - 1) == 0 for n in lengths)
    assert packed_rows(spark, docs[:0], 1, 2048) == []


def test_pieces_fill_sequences_of_their_class():
    for tokens in range(1, 2049):
        lengths = piece_lengths(tokens, 2048)
        assert sum(lengths) == tokens
        assert all(2048 // n * n >= 0.98 * 2048 for n in lengths)
        assert len(lengths) <= 5


def test_texts_are_packed_as_their_tokens_are(spark):
    rows = [(1, "Some words, some more."), (2, None), (3, ""), (4, "word " * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert pack_texts(df).collect() == pack_documents(encoded_documents(df)).collect()
