"""BPE encoding and decoding of whole documents: speculate, verify, and merge only where needed.

A greedy longest match proposes the tokens of each new word.  A proposal is the
true encoding exactly if every two neighbouring tokens, merged alone, would
stay apart.  That is tested for all pairs of a batch at once; only words with a
failing pair go through the merges one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from relaydesk.llm.tables import read_corpus_table
from relaydesk.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
# The vocabulary's word pattern, as its file states it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
WORDS_REMEMBERED = 400_000
NEVER = np.iinfo(np.int64).max
# Added to the code of a word's last symbol; the symbols for bytes are below it.
LAST = 512


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: its own if printable, else the next from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


_assigned: set[str] = set()


def newer_than_python(text: str) -> bool:
    """Whether ``text`` has characters that Python's Unicode tables don't assign; the vocabulary's rules may know them."""
    unseen = set(text) - _assigned
    if not unseen:
        return False
    newer = {c for c in unseen if unicodedata.category(c) == "Cn"}
    _assigned.update(unseen - newer)
    return bool(newer)


class WordPieces:
    """A BPE vocabulary with word ends, built from the text of its JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.end: str = model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        every = self.ids | self.special
        self.tokens = [""] * (max(every.values()) + 1)
        for token, number in every.items():
            self.tokens[number] = token
        self.symbols = byte_symbols()
        self.word_pattern = regex.compile(f"{WORD_PATTERN}| ")
        self.space_pattern = regex.compile(r"\p{White_Space}+")
        # The vocabulary's own Unicode tables, where Python's may differ: newer characters, and the order of marks.
        self.newer_normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.newer_words = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        self._merges([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]])
        # Token ids of words and chunks; a special token is kept behind a line break, which no chunk has.
        self.always_known = {f"\n{content}": np.array([number], "<u4").tobytes() for content, number in self.special.items()} | {"": b"", " ": b""}
        self.known: dict[str, bytes] = dict(self.always_known)

    def _merges(self, merges: list[tuple[str, str]]) -> None:
        size = len(self.tokens)
        left, right = np.array([[self.ids[a], self.ids[b]] for a, b in merges]).T
        made = np.array([self.ids[a + b] for a, b in merges])
        self.made = made
        self.symbol_ids = np.array([self.ids.get(chr(c) + end, -1) for end in ("", self.end) for c in range(LAST)])
        keys = left * size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        # Outer edges of each token's merge tree: the pieces that touch its
        # last and its first place, and the merge that absorbs each.
        own_rank = np.full(size, NEVER)
        own_rank[made] = np.arange(len(made))
        part_left, part_right = np.full(size, -1), np.full(size, -1)
        part_left[made], part_right[made] = left, right
        self.last_pieces = self._edge(part_right, own_rank)
        self.first_pieces = self._edge(part_left, own_rank)
        sound = np.ones(size, bool)
        sound[made] = ~self.merging(left, right, before=np.arange(len(made)))
        while True:  # a token is reached only if its parts are
            both = sound.copy()
            both[made] &= sound[left] & sound[right]
            if (both == sound).all():
                break
            sound = both
        self._tree({token: number for token, number in self.ids.items() if sound[number]})

    def _tree(self, tokens: dict[str, int]) -> None:
        """Prefix tree of the tokens as sorted (node, symbol) keys; a word's last symbol is its own kind."""
        children: dict[int, int] = {}
        token_at = [-1]
        for token, number in tokens.items():
            ends = token.endswith(self.end) and token != self.end
            symbols = [ord(c) for c in (token[: -len(self.end)] if ends else token)]
            if ends:
                symbols[-1] += LAST
            node = 0
            for symbol in symbols:
                key = node * 2 * LAST + symbol
                if key not in children:
                    children[key] = len(token_at)
                    token_at.append(-1)
                node = children[key]
            token_at[node] = number
        self.tree_keys = np.array(sorted(children))
        self.tree_nodes = np.array([children[k] for k in self.tree_keys.tolist()])
        self.token_at = np.array(token_at)

    @staticmethod
    def _edge(part: np.ndarray, own_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces, until = [np.arange(len(part))], [np.full(len(part), NEVER)]
        while (pieces[-1] >= 0).any():
            now = pieces[-1]
            pieces.append(np.where(now >= 0, part[now], -1))
            until.append(np.where(now >= 0, own_rank[now], -1))
        return np.stack(pieces[:-1]), np.stack(until[:-1])

    def merging(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Which pairs of neighbouring tokens would merge across their border, at a merge earlier than ``before``.

        A merge of two pieces across the border happens if both still exist at
        its turn; of equal merges, the one further left comes first.
        """
        out = np.zeros(len(a), bool)
        limit = np.full(len(a), NEVER) if before is None else before
        for x, x_until in zip(*self.last_pieces):
            for y, y_until in zip(*self.first_pieces):
                rows = np.flatnonzero((x[a] >= 0) & (y[b] >= 0) & ~out)
                if not len(rows):
                    continue
                one, two = a[rows], b[rows]
                turn = self.pair_turns(x[one], y[two])
                out[rows] = (turn < x_until[one]) & (turn <= y_until[two]) & (turn < limit[rows])
        return out

    def longest_matches(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy proposals: the longest token at each place, then on from its end, in all words at once.

        Returns the tokens, word after word, and how many each word has.
        """
        ends = np.cumsum(lengths)
        here, upto = ends - lengths, ends - lengths
        node, best = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        active = np.flatnonzero(lengths)
        found_words, found_tokens = [], []
        while len(active):
            inside = here[active] < ends[active]
            keys = node[active] * 2 * LAST + symbols[np.minimum(here[active], len(symbols) - 1)]
            at = np.minimum(np.searchsorted(self.tree_keys, keys), len(self.tree_keys) - 1)
            moves = inside & (self.tree_keys[at] == keys)
            going, node_now = active[moves], self.tree_nodes[at[moves]]
            node[going] = node_now
            here[going] += 1
            token = self.token_at[node_now]
            longer = token >= 0
            best[going[longer]] = token[longer]
            upto[going[longer]] = here[going[longer]]
            stuck = active[~moves]
            found_words.append(stuck)
            found_tokens.append(best[stuck])
            here[stuck] = upto[stuck]
            node[stuck] = 0
            active = np.concatenate((going, stuck[here[stuck] < ends[stuck]]))
        if not found_words:
            return np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
        words = np.concatenate(found_words)
        return np.concatenate(found_tokens)[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))

    def pair_turns(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge order."""
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merged(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Exact encodings: in every word at once, the earliest merge first, from the left."""
        tokens = self.symbol_ids[symbols]
        word = np.repeat(np.arange(len(lengths)), lengths)
        turn = np.full(len(tokens), NEVER)
        fresh = np.arange(len(tokens))  # tokens whose turn with the next one is to be looked up
        out = [b""] * len(lengths)
        while len(tokens):
            turn[fresh] = NEVER
            fresh = fresh[fresh + 1 < len(tokens)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            turn[fresh] = self.pair_turns(tokens[fresh], tokens[fresh + 1])
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            counts = np.diff(np.append(starts, len(tokens)))
            first = np.minimum.reduceat(turn, starts)
            done = first == NEVER
            stay = np.repeat(~done, counts)
            ids, ends = tokens[~stay].astype("<u4").tobytes(), (4 * np.cumsum(counts[done])).tolist()
            for k, a, b in zip(word[starts[done]].tolist(), [0, *ends], ends):
                out[k] = ids[a:b]
            now = (turn == np.repeat(first, counts)) & stay
            # Of overlapping equal pairs, as in a run of one letter, every second one merges.
            run_start = now & ~np.concatenate(([False], now[:-1]))
            offset = np.arange(len(now)) - np.maximum.accumulate(np.where(run_start, np.arange(len(now)), 0))
            hits = np.flatnonzero(now & (offset % 2 == 0))
            tokens[hits] = self.made[turn[hits]]
            stay[hits + 1] = False
            changed = np.zeros(len(tokens), bool)
            changed[hits] = changed[np.maximum(hits - 1, 0)] = True
            tokens, word, turn, fresh = tokens[stay], word[stay], turn[stay], np.flatnonzero(changed[stay])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        spelled = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbols) for w in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        symbols = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4").astype(np.int64)
        symbols[np.cumsum(lengths) - 1] += LAST
        flat, counts = self.longest_matches(symbols, lengths)
        word_of = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(flat[inner] * len(self.tokens) + flat[inner + 1], return_inverse=True)
        failing = self.merging(pairs // len(self.tokens), pairs % len(self.tokens))[which]
        wrong = np.zeros(len(words), bool)
        wrong[word_of[inner[failing]]] = True
        ids, ends = flat.astype("<u4").tobytes(), np.cumsum(counts).tolist()
        out = [ids[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
        exact = self.merged(symbols[np.repeat(wrong, lengths)], lengths[wrong])
        for k, word_ids in zip(np.flatnonzero(wrong).tolist(), exact):
            out[k] = word_ids
        return out

    def normal(self, text: str) -> str:
        if not text.isascii():
            if newer_than_python(text) or not unicodedata.is_normalized("NFC", text):
                return self.newer_normal.normalize_str(text)
            # Letters are lowered one by one: a sigma has no final form.
            text = text.replace("Σ", "σ")
        return text.lower()

    def chunks(self, text: str) -> list[str]:
        """Pieces of a text between white space, and its special tokens."""
        if "<|" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [c for k, part in enumerate(parts) for c in ([f"\n{part}"] if k % 2 else self.chunks(part))]
        text = self.normal(text)
        if not text.isprintable() and any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for space
            return [c for c in self.space_pattern.split(text) if c]
        return text.split()

    def words(self, chunks: list[str]) -> list[str]:
        """Words of all chunks, with a space after each chunk."""
        joined = " ".join([*chunks, ""])
        if newer_than_python(joined):
            return [w for c in chunks for w in (*(word for word, _ in self.newer_words.pre_tokenize_str(c)), " ")]
        return self.word_pattern.findall(joined)

    def learn(self, chunks: list[str]) -> None:
        """Encode the chunks that are not yet known."""
        if len(self.known) > WORDS_REMEMBERED:
            self.known = dict(self.always_known)
        known = self.known
        fresh = [c for c in chunks if c not in known]
        several = [c for c in fresh if not (c.isascii() and c.isalpha())]
        words = self.words(several)
        distinct = list(set(fresh).difference(several).union(words) - known.keys())
        known.update(zip(distinct, self.encode_words(distinct)))
        ids = [known[w] for w in words]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))[[w == " " for w in words]].tolist()
        joined = b"".join(ids)
        known.update((c, joined[a:b]) for c, a, b in zip(several, [0, *ends], ends))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text.  Every distinct chunk is looked up once, its ids are then copied to all its places."""
        chunks = pc.split_pattern(pa.array([" ".join(self.chunks(text)) for text in texts], pa.string()), " ")
        coded = chunks.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.learn(distinct)
        ids = [self.known[c] for c in distinct]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), "<i4")).take(coded.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(chunks.offsets), tokens.values)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with a space between them: the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_loaded: dict[int, WordPieces] = {}


def vocabulary(shared) -> WordPieces:
    """The broadcast vocabulary, built once per Python worker."""
    if shared.value[0] not in _loaded:
        _loaded.clear()
        _loaded[shared.value[0]] = WordPieces(shared.value[1])
    return _loaded[shared.value[0]]


def share_vocabulary(spark: SparkSession, folder: str | None = None):
    """Ship the vocabulary file (under 2 MB) to the workers; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    return spark.sparkContext.broadcast((hashlib.sha256(definition.encode()).hexdigest(), definition))


def encoded_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Batches of documents (doc_id, text) as batches of their token ids, inside a task."""
    pieces = vocabulary(shared)
    for part in slices(batches, "text", 4 << 20):
        tokens = pieces.encode([t or "" for t in part.column("text").to_pylist()])
        counts = tokens.value_lengths().cast(pa.int64())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, tokens], names=["doc_id", "n_tokens", "token_ids"])


def encoded_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text): doc_id, n_tokens, token_ids array<int>.

    Null texts count as empty and have no tokens.  Row for row: repeated rows stay.
    """
    shared = share_vocabulary(docs.sparkSession, folder)
    schema = "doc_id long, n_tokens long, token_ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded_batches(batches, shared), schema)


def decoded_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Text of every row of ``encoded`` (doc_id, token_ids), beside the ids as 32-bit little-endian bytes."""
    shared = share_vocabulary(encoded.sparkSession, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(shared)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256)
                rows = [x.values.to_numpy() for x in part.column("token_ids")]
                texts = [pieces.decode(ids) for ids in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([ids.astype("<u4").tobytes() for ids in rows], pa.binary()), pa.array(texts, pa.string())],
                    names=["doc_id", "token_bytes", "text"],
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_bytes binary, text string")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    decoded = decoded_documents(encoded_documents(read_corpus_table(spark, base, "documents")))
    return decoded.select(
        "doc_id",
        F.floor(F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The training rows: doc_id, n_tokens and token_ids of every document."""
    return encoded_documents(docs)
