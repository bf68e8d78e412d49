"""Documents rewritten so that a model learns to fill in their middle.

A text is cut at two places between units and its parts are put in another
order, each behind a marker.  A unit is a run of ASCII letters or any other
single character.  Cuts are found on the UTF-8 bytes of a whole batch, eight
at a time as 64-bit words: arithmetic on a word marks the bytes that end a
unit, the marks of all words are counted and summed up, and the n-th mark is
searched for in the sums and then within one word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.tables import read_corpus_table
from relaydesk.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

_EACH = 0x0101010101010101
_HIGH = np.uint64(0x80 * _EACH)


class Rewriting(NamedTuple):
    """How documents are drawn; percentages of documents."""

    seed: int = 1
    percent_rewritten: int = 90
    percent_suffix_first: int = 20  # of the rewritten ones


class Marks:
    """Marked bytes of a buffer: how many lie before a place, and where the n-th is.

    A mark is the highest bit of its byte.  The last word holds no marks.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def upto(self, place: np.ndarray) -> np.ndarray:
        """Number of marked bytes before byte ``place``."""
        word = place >> 3
        below = (np.uint64(1) << (8 * (place & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def end_of(self, n: np.ndarray) -> np.ndarray:
        """The place after the n-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, n, "left") - 1
        left, skip = self.words[word], n - self.before[word] - 1
        for k in range(7):
            left = np.where(skip > k, left & (left - np.uint64(1)), left)
        lowest = left & (~left + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def as_words(raw: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, zeros behind them."""
    padded = np.zeros((len(raw) // 8 + 2) * 8, np.uint8)
    padded[: len(raw)] = raw
    return padded.view("<u8")


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    return (marks >> np.uint64(8)) | (np.append(marks[1:], np.uint64(0)) << np.uint64(56))


def _letters(words: np.ndarray) -> np.ndarray:
    """Marks the ASCII letters: adding carries into the highest bit from 'a' on, or from behind 'z' on."""
    folded = (words | np.uint64(0x20 * _EACH)) & ~_HIGH
    from_a, behind_z = (folded + np.uint64((0x80 - first) * _EACH) for first in (ord("a"), ord("z") + 1))
    return from_a & ~behind_z & ~words & _HIGH


def unit_marks(raw: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """The last bytes of all units, and of all characters, of the texts between ``offsets``."""
    words = as_words(raw)
    continuing = words & ~(words << np.uint64(1)) & _HIGH  # bytes 10xxxxxx
    characters = ~_next_byte(continuing) & _HIGH
    characters.view(np.uint8)[len(raw) :] = 0
    letters = _letters(words)
    units = characters & ~(letters & _next_byte(letters))
    units.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80  # a text's last byte, whatever comes next
    return Marks(units), Marks(characters)


def drawn_numbers(seed: int, doc_ids: list) -> np.ndarray:
    """Four 32-bit numbers per document, the same in every run: the first hex digits of a hash of seed and id."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _rewrite(batches: Iterator[pa.RecordBatch], how: Rewriting) -> Iterator[pa.RecordBatch]:
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    for part in slices(batches, "text", 4 << 20):
        raw, offsets = text_bytes(part.column("text"))
        units, characters = unit_marks(raw, offsets)
        start, end = offsets[:-1], offsets[1:]
        first = units.upto(start)
        n = units.upto(end) - first
        drawn = drawn_numbers(how.seed, part.column("doc_id").to_pylist())
        cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
        one, two = (np.where(cut > 0, units.end_of(np.maximum(first + cut, 1)), start) for cut in cuts.T) if len(raw) else (start, start)
        chars = [characters.upto(b) - characters.upto(a) for a, b in ((start, one), (one, two))]
        data = raw.tobytes()
        forms, outputs = [], []
        suffix_first = drawn[:, 3] % 100 < how.percent_suffix_first
        kept = (n == 0) | (drawn[:, 2] % 100 >= how.percent_rewritten)
        for a, b, c, d, spm, plain in zip(*(x.tolist() for x in (start, one, two, end, suffix_first, kept))):
            text = data[a:d]
            if plain or prefix_mark in text or suffix_mark in text or middle_mark in text:
                forms.append(PLAIN)
                outputs.append(text)
                continue
            prefix, middle, suffix = data[a:b], data[b:c], data[c:d]
            forms.append(SPM if spm else PSM)
            ahead = (suffix_mark, suffix, prefix_mark, prefix) if spm else (prefix_mark, prefix, suffix_mark, suffix)
            outputs.append(b"".join((*ahead, middle_mark, middle)))
        plain = np.array([f == PLAIN for f in forms])
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").cast(pa.int64()),
                pa.array(n),
                pa.array(forms),
                *(pa.array(c, mask=plain) for c in chars),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(docs: DataFrame, how: Rewriting = Rewriting()) -> DataFrame:
    """``docs`` (doc_id, text) rewritten for filling in the middle, row for row.

    Returns doc_id, ``n`` units of the text, ``form``, the characters of
    prefix and middle, and ``output``.  A document's cuts and form depend on the
    seed and its id alone.  Most documents become ``psm``
    (``<P>``prefix``<S>``suffix``<M>``middle), some ``spm``
    (``<S>``suffix``<P>``prefix``<M>``middle).  The rest stay ``plain``, as do
    empty and NULL texts (both with an empty output) and texts that hold a
    marker; their prefix and middle are NULL.  Repeated rows are rewritten
    alike, other columns are ignored, and an empty table gives no rows.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _rewrite(batches, how), schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that was rewritten into ``output``."""
    body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)

    def parts(second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(body, second, -1)
        return F.substring_index(body, second, 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    suffix_ahead, prefix_behind, middle_last = parts(PREFIX)
    return (
        F.when(form == PSM, F.concat(prefix, middle, suffix))
        .when(form == SPM, F.concat(prefix_behind, middle_last, suffix_ahead))
        .otherwise(output)
    )


def rewritten_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document rewritten, with digests of the output and of the text restored from it."""
    rewritten = fill_in_middle(read_corpus_table(spark, base, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return rewritten.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
