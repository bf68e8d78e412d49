"""Tokenized documents packed into sequences of fixed length, with hardly any padding.

A piece of tokens belongs to the class of how many of its size fit into a
sequence: one, two, three and so on.  Sequences hold pieces of one class only,
always as many as fit.  Documents are cut so that such a sequence is almost
full.  Every task fills the sequences of its own documents, so nothing is
shuffled or counted first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.tables import read_corpus_table
from relaydesk.llm.word_pieces import encoded_batches, share_vocabulary

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Largest share of a sequence that may stay free to spare a document one more cut.
SPARE = 0.01
# Sequence numbers that one task can give out.
TASK_SEQUENCES = 1 << 33

PACKED = "doc_id long, start long, token_bytes binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=None)
def piece_lengths(tokens: int, capacity: int, spare: float = SPARE) -> tuple[int, ...]:
    """How to cut ``tokens``, at most ``capacity``: the last piece is a size that fills a sequence.

    With k of the rest fitting into a sequence, the rest stays whole if k of
    them leave at most ``spare`` free.  Otherwise a piece is cut off of which
    exactly k + 1 fit.
    """
    lengths = []
    while tokens:
        fitting = capacity // tokens
        whole = fitting * tokens >= (1 - spare) * capacity
        lengths.append(tokens if whole else capacity // (fitting + 1))
        tokens -= lengths[-1]
    return tuple(lengths)


def _last_sequences(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """The pieces of unfinished sequences end to end: full sequences, then powers of two, so none needs padding."""
    rest = sum(len(ids) for _, _, ids, _ in pieces) // 4
    room, held = 0, []
    for doc_id, start, ids, doc_tokens in pieces:
        while ids:
            if not room:
                room = capacity if rest >= capacity else 1 << (rest.bit_length() - 1)
                rest -= room
            taken = ids[: 4 * room]
            held.append((doc_id, start, taken, doc_tokens))
            ids, start, room = ids[4 * room :], start + len(taken) // 4, room - len(taken) // 4
            if not room:
                yield held
                held = []


def _fill(batches: Iterator[pa.RecordBatch], capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    task = TaskContext.get()
    sequence = (task.partitionId() if task else 0) * TASK_SEQUENCES
    unfinished: dict[int, list[tuple]] = {}
    rows: list[tuple] = []

    def place(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, ids, doc_tokens, sequence, offset))
            offset += len(ids) // 4
        sequence += 1

    def packed() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PACKED.split(", ")])

    for batch in batches:
        for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids")):
            ids = (tokens.values.to_numpy().astype("<u4").tobytes() if tokens.is_valid else b"") + end
            doc_tokens = len(ids) // 4
            full, rest = divmod(doc_tokens, capacity)
            start = 0
            for length in (*[capacity] * full, *piece_lengths(rest, capacity)):
                fitting = capacity // length
                held = unfinished.setdefault(fitting, [])
                held.append((doc_id, start, ids[4 * start : 4 * (start + length)], doc_tokens))
                start += length
                if len(held) == fitting:
                    place(unfinished.pop(fitting))
            if len(rows) >= 4096:
                yield packed()
    for pieces in _last_sequences([p for k in sorted(unfinished) for p in unfinished[k]], capacity):
        place(pieces)
    if rows:
        yield packed()


def pack_documents(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of the documents in ``encoded`` (doc_id, token_ids) and their places in sequences.

    ``end_id`` is put behind every document, so one without tokens, or with
    NULL, still has a piece.  Returns for every piece its document, the tokens
    before it there (``start``), its ids as little-endian 32-bit integers, the
    document's tokens, and the sequence and its tokens before the piece.  No
    sequence exceeds ``capacity``; one is to be padded up to it unless its
    length is a power of two.  Repeated rows are packed each time, other columns
    are ignored, and an empty table gives no rows.

    A task holds only the pieces of unfinished sequences, at most one for each
    class (about twice the square root of ``capacity``).  At its end these are
    put end to end.  Sequence numbers depend on how the rows are dealt to tasks.
    """
    return encoded.select("doc_id", "token_ids").mapInArrow(partial(_fill, capacity=capacity, end_id=end_id), PACKED)


def pack_texts(docs: DataFrame, folder: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``pack_documents`` for texts: tokenizes ``docs`` (doc_id, text) in the same task, so the ids needn't travel.

    A NULL text counts as empty.  ``folder`` holds the vocabulary and defaults to TOKENIZER_DIR.
    """
    shared = share_vocabulary(docs.sparkSession, folder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fill(encoded_batches(batches, shared), capacity, end_id)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document tokenized and packed, with a checksum of each piece's ids."""
    packed = pack_texts(read_corpus_table(spark, base, "documents"))
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("token_bytes") / 4).cast("long").alias("length"),
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
