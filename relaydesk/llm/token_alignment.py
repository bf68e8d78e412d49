"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other do.

The tokens of both vocabularies cover the same bytes of a text.  Where tokens
of both end together they are linked.  Two linked tokens end with the same
bytes, so one of them is an ending of the other.  The vocabularies alone thus
give every pair that can ever be linked, a few per token, whatever the corpus.

A minimal perfect hash numbers these pairs.  Every task counts its links in
one dense vector by that number; the vectors are summed in a tree.  A second
pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.tables import read_corpus_table, stored
from relaydesk.llm.word_pieces import byte_symbols
from relaydesk.llm.words import mixed, slices, text_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# The byte-level vocabulary's word pattern.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS_PER_ROW = 1 << 16
TREE_WIDTHS = (256, 1)
# Bytes of one side's token ids that are aligned at a time, or one longer document's.
ALIGNED_BYTES = 1 << 19

ENCODED = "doc_id long, a_ids binary, b_ids binary"


def id_type(tokens: int) -> str:
    """How the ids of a vocabulary of that many tokens are stored."""
    return "<u2" if tokens <= 1 << 16 else "<u4"


class PairNumbers:
    """Minimal perfect hash: numbers distinct 64-bit keys from 0 on, without gaps.

    Keys are hashed into a bit array of twice their number.  Those alone in
    their place are numbered there; the others go on to a next, smaller array.
    The keys are kept by their number to verify a lookup.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty(len(keys), np.int64)
        left, numbered = np.unique(keys), 0
        if len(left) != len(keys):
            raise ValueError("keys repeat")
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            level = np.where(alone, numbered + np.cumsum(alone) - 1, -1).astype(np.int32)
            placed = alone[places]
            self.keys[level[places[placed]]] = left[placed]
            self.levels.append(level)
            numbered += int(alone.sum())
            left = left[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64(level << 56)) % np.uint64(size)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that was not numbered is an error."""
        numbers = np.full(len(keys), -1)
        open_keys = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            numbers[open_keys] = level[self._places(keys[open_keys], n, len(level))]
            open_keys = open_keys[numbers[open_keys] < 0]
            if not len(open_keys):
                break
        if len(open_keys) or (self.keys[numbers] != keys).any():
            raise ValueError("tokens are linked that have no common ending")
        return numbers


class Vocabularies:
    """Byte lengths of both vocabularies' tokens, and the numbers of all pairs that can be linked: a few MB in all."""

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]):
        self.a_lengths, self.b_lengths = (np.array(list(map(len, tokens))) for tokens in (a_tokens, b_tokens))
        self.numbers = PairNumbers(self._linkable(a_tokens, b_tokens))

    def key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.b_lengths) + b

    def _linkable(self, a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
        """Keys of all pairs of which one token is an ending of the other."""
        by_bytes: tuple[dict[bytes, list[int]], ...] = (defaultdict(list), defaultdict(list))
        for known, tokens in zip(by_bytes, (a_tokens, b_tokens)):
            for number, token in enumerate(tokens):
                known[token].append(number)
        a_ids, b_ids = by_bytes
        pairs = [(a, b) for a, token in enumerate(a_tokens) for k in range(len(token)) for b in b_ids.get(token[k:], ())]
        pairs += [(a, b) for b, token in enumerate(b_tokens) for k in range(1, len(token)) for a in a_ids.get(token[k:], ())]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return self.key(a, b)


class Encoders:
    """Both tokenizers, and the bytes of their tokens by id."""

    def __init__(self, byte_definition: str, piece_definition: bytes):
        definition = json.loads(byte_definition)
        special = {token["content"] for token in definition["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(map(byte_of.get, t)): n for t, n in definition["model"]["vocab"].items() if t not in special}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_definition)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in ((n, self.pieces.id_to_piece(n)) for n in range(self.pieces.get_piece_size()))
        ]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of a text by both; none where the tokens don't cover a space and the text, byte for byte."""
        if not text:
            return [], []
        a, b, covered = self.byte_level.encode_ordinary(f" {text}"), self.pieces.encode(text), f" {text}".encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == covered == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])


_loaded: dict[str, Encoders] = {}


def encoders_of(shared) -> Encoders:
    """The broadcast tokenizers, built once per Python worker."""
    name, byte_definition, piece_definition = shared.value
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Encoders(byte_definition, piece_definition)
    return _loaded[name]


def read_definitions(folder: str | None = None) -> tuple[str, str, bytes]:
    """Both vocabulary files (about 2 MB) and a name for their contents; ``folder`` defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        byte_definition, piece_definition = a.read(), b.read()
    return hashlib.sha256(byte_definition.encode() + piece_definition).hexdigest(), byte_definition, piece_definition


def encoded_by_both(docs: DataFrame, shared) -> DataFrame:
    """Token ids of every text of ``docs`` by both tokenizers, row for row, as packed integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders_of(shared)
        kinds = [id_type(len(tokens)) for tokens in (both.a_bytes, both.b_bytes)]
        for part in slices(batches, "text"):
            rows = [[np.array(ids, kind).tobytes() for ids, kind in zip(both.encode(t), kinds)] for t in part.column("text").to_pylist()]
            a_ids, b_ids = (pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), a_ids, b_ids], names=["doc_id", "a_ids", "b_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


class Links(NamedTuple):
    """Tokens of a batch of documents and the places in them that end together."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_rows: np.ndarray  # index of each document's first token, and the number of tokens
    b_rows: np.ndarray
    a: np.ndarray  # index of the linked tokens
    b: np.ndarray


def _flat(column: pa.Array, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, and the index of each row's first one."""
    raw, offsets = text_bytes(column)
    kind = np.dtype(id_type(tokens))
    return raw.view(kind).astype(np.int64), offsets // kind.itemsize


def linked(both: Vocabularies, batch: pa.RecordBatch) -> Links:
    """Links of a batch of encoded documents; both tokenizers cover the same bytes, so one running sum serves all."""
    a_ids, a_rows = _flat(batch.column("a_ids"), len(both.a_lengths))
    b_ids, b_rows = _flat(batch.column("b_ids"), len(both.b_lengths))
    a_ends, b_ends = np.cumsum(both.a_lengths[a_ids]), np.cumsum(both.b_lengths[b_ids])
    at = np.searchsorted(b_ends, a_ends)
    together = np.flatnonzero(b_ends[at] == a_ends) if len(b_ends) else np.empty(0, np.int64)
    return Links(a_ids, b_ids, a_rows, b_rows, together, at[together])


def link_counts(encoded: DataFrame, vocabularies) -> np.ndarray:
    """How often each pair is linked in all of ``encoded``, by the pair's number.

    The result has one count for each pair that the vocabularies allow, so its
    size does not depend on the corpus.
    """
    schema = "part int, row int, counts binary"

    def rows(part: int, vectors: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for n, vector in vectors.items():
            columns = [pa.array([part], pa.int32()), pa.array([n], pa.int32()), pa.array([vector.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "row", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies.value
        size = len(both.numbers.keys)
        total = np.zeros(size, np.int64)
        for batch in slices(batches, "a_ids", ALIGNED_BYTES):
            links = linked(both, batch)
            total += np.bincount(both.numbers.of(both.key(links.a_ids[links.a], links.b_ids[links.b])), minlength=size)
        yield from rows(TaskContext.get().partitionId(), {n: total[n * COUNTS_PER_ROW :][:COUNTS_PER_ROW] for n in range(-(-size // COUNTS_PER_ROW))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for batch in batches:
            for part, n, counts in zip(*(column.to_pylist() for column in batch.columns)):
                vector = np.frombuffer(counts, np.int64)
                sums[part][n] = sums[part][n] + vector if n in sums[part] else vector
        for part, vectors in sums.items():
            yield from rows(part, vectors)

    vectors = encoded.select("a_ids", "b_ids").mapInArrow(count, schema)
    for width in TREE_WIDTHS:
        vectors = vectors.withColumn("part", F.col("part") % width).repartition("part", "row").mapInArrow(add, schema)
    summed = sorted((r["row"], bytes(r["counts"])) for r in vectors.collect())
    return np.frombuffer(b"".join(counts for _, counts in summed), np.int64)


def highest_per_piece(both: Vocabularies, counts: np.ndarray) -> np.ndarray:
    """By pair number, the highest count that the pair's second token has with any first one."""
    piece = both.numbers.keys % len(both.b_lengths)
    highest = np.zeros(len(both.b_lengths), np.int64)
    np.maximum.at(highest, piece, counts)
    return highest[piece]


def written_tokens(both: Vocabularies) -> pa.StringArray:
    """Every id as text four times: alone, and before each of ``,``, ``|`` and ``;``."""
    size = max(len(both.a_lengths), len(both.b_lengths))
    return pa.array([f"{token}{mark}" for token in range(size) for mark in ("", ",", "|", ";")])


def group_texts(links: Links, written: pa.StringArray) -> pa.StringArray:
    """Each document's groups as text: ids of one side, ``|``, ids of the other, and ``;`` between groups."""
    a_mark, b_mark = np.ones(len(links.a_ids), np.int64), np.ones(len(links.b_ids), np.int64)
    a_mark[links.a], b_mark[links.b] = 2, 3
    b_mark[links.b_rows[1:][np.diff(links.b_rows) > 0] - 1] = 0
    # A token comes after all tokens of earlier groups; those of the second side also after the first side of their own.
    a_group = np.searchsorted(links.a, np.arange(len(a_mark)))
    b_group = np.searchsorted(links.b, np.arange(len(b_mark)))
    b_before = np.concatenate(([0], links.b + 1))
    tokens = np.empty(len(a_mark) + len(b_mark), np.int64)
    tokens[np.arange(len(a_mark)) + b_before[a_group]] = links.a_ids * 4 + a_mark
    tokens[np.arange(len(b_mark)) + (links.a + 1)[b_group]] = links.b_ids * 4 + b_mark
    # The texts of all tokens lie one after the other; documents are cut out of them.
    _, offsets, text = written.take(pa.array(tokens)).buffers()
    bounds = np.frombuffer(offsets, np.int32)[links.a_rows + links.b_rows] if offsets else np.zeros(len(links.a_rows), np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), text)


def aligned_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the two tokenizers of ``folder`` cut each text of ``docs`` (doc_id, text), and how usual its links are.

    Returns per row doc_id, the tokens of both sides (``n_a``, ``n_b``), the
    groups between common ends and the links (``n_groups``, ``n_links``, one
    for each common end), the links whose count in the corpus is the highest of
    their second token (``n_best``, ties included), the sum of the links'
    counts (``count_sum``), and ``groups`` as text.  NULL and empty texts, and
    those that a tokenizer changes, have no tokens: zeros and an empty text.
    Repeated rows count each time, other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_definitions(folder))
    encoded = stored(encoded_by_both(docs, shared))
    encoders = Encoders(*shared.value[1:])
    vocabularies = spark.sparkContext.broadcast(Vocabularies(encoders.a_bytes, encoders.b_bytes))
    counts = link_counts(encoded, vocabularies)
    known = spark.sparkContext.broadcast((counts, highest_per_piece(vocabularies.value, counts)) if len(counts) else None)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies.value
        written = written_tokens(both)
        for batch in slices(batches, "a_ids", ALIGNED_BYTES):
            links = linked(both, batch)
            numbers = both.numbers.of(both.key(links.a_ids[links.a], links.b_ids[links.b]))
            of_row = np.searchsorted(links.a, links.a_rows)

            def per_row(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[of_row]))

            count, highest = (vector[numbers] for vector in known.value)
            n_links = pa.array(np.diff(of_row))
            columns = [pa.array(np.diff(links.a_rows)), pa.array(np.diff(links.b_rows)), n_links, n_links]
            columns += [per_row(count == highest), per_row(count), group_texts(links, written)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return encoded.mapInArrow(align, ", ".join(f"{n} long" for n in names[:-1]) + ", groups string")


def aligned_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Every document's alignment, with a digest of its groups (empty without tokens)."""
    aligned = aligned_documents(read_corpus_table(spark, base, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
