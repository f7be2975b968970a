"""Token alignment against a slow version with other encoders, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from greenledger.llm import token_pairs

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens(texts):
    """Per text, the (id, bytes) of its tokens under both vocabularies, or None."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet = sorted(ByteLevel.alphabet(), key=ord)
    plain = [c for c in alphabet if ord(c) < 256]
    byte = {c: ord(c) for c in plain} | dict(zip([c for c in alphabet if ord(c) > 255], [b for b in range(256) if chr(b) not in plain]))
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        same = {b"".join(t for _, t in x) for x in (a, b)} == {f" {text}".encode()}
        yield (a, b) if text and same else None


def by_hand(texts):
    docs = []
    for found in tokens(texts):
        spans = []
        for side in found or ((), ()):
            at, out = 0, []
            for i, data in side:
                out.append((at, at + len(data), i))
                at += len(data)
            spans.append(out)
        a, b = spans
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in spans) for start, end in zip([0, *cuts], cuts)]
        docs.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in docs for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return [(a, b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in docs]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_matches_slow_alignment(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(token_pairs, "BUCKET_PAIRS", 20)
        monkeypatch.setattr(token_pairs, "BLOCK_PAIRS", 400)
        monkeypatch.setattr(token_pairs, "FAN_IN", 2)
    rng = random.Random(3)
    words = "the  river's Überfluß 東京 2024 <|endoftext|> <s> naïve\n\n don't \t🙂 é aaaaaaaa unbelievable internationalization ▁ ...".split(" ")
    texts = [" ".join(rng.choice(words[:-2]) for _ in range(rng.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "  two  spaces ", "a▁b", "\u0000x", "<0x41>", "é", "word " * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a int").repartition(7)
    got = token_pairs.align_tokens(docs, *FILES).collect()
    expected = [(i if i % 9 else None, *row) for i, row in enumerate(by_hand(texts))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert token_pairs.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
