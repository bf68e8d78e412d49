import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from relaydesk.llm.token_alignment import PairNumbers, aligned_documents

TEXTS = [
    "The cat sat on the mat.", "", None, "a", " ", "  two  spaces ", "naïve café 😀 日本語", "line\nline\n\n\ttab", "<s> is </s> plain <|endoftext|>",
    "x" * 3000, "holds ▁ itself", "ﬁ ligature", "\x00 control", "The cat sat on the mat.", "internationalisation of tokenizers, 12345.67",
]


def by_hand(texts):
    """Tokens, ends and links of each text, one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    from relaydesk.llm.word_pieces import byte_symbols

    byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
    out = []
    for text in texts:
        text = text or ""
        a = [(i, bytes(byte_of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids]
        b = []
        for i in b_side.encode(text):
            piece = b_side.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
        covered = f" {text}".encode()
        if not text or b"".join(t for _, t in a) != covered or b"".join(t for _, t in b) != covered:
            out.append(None)
            continue
        groups, held, ends = [], ([], []), [0, 0]
        left = [list(a), list(b)]
        while left[0] or left[1]:
            side = 0 if ends[0] <= ends[1] and left[0] else 1
            number, token = left[side].pop(0)
            held[side].append(number)
            ends[side] += len(token)
            if ends[0] == ends[1]:
                groups.append(held)
                held = ([], [])
        out.append((len(a), len(b), groups))
    return out


def test_equals_aligning_by_hand(spark):
    df = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    got = {r.doc_id: r for r in aligned_documents(df).collect()}
    expected = by_hand(TEXTS)
    counts = Counter((a[-1], b[-1]) for row in expected if row for a, b in row[2])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(got) == len(TEXTS) and sum(row is not None for row in expected) > 8
    for doc_id, row in enumerate(expected):
        n_a, n_b, groups = row or (0, 0, [])
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert tuple(got[doc_id]) == (doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), text)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_documents(empty).count() == 0


def test_pairs_are_numbered_without_gaps_and_verified():
    keys = np.random.default_rng(1).choice(1 << 31, 50_000, replace=False)
    numbers = PairNumbers(keys)
    assert sorted(numbers.of(keys).tolist()) == list(range(len(keys)))
    assert (numbers.keys[numbers.of(keys)] == keys).all()
    with pytest.raises(ValueError):
        numbers.of(np.array([keys[0], 1 << 40]))
    with pytest.raises(ValueError):
        PairNumbers(np.array([3, 3]))
