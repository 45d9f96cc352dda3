"""Packing: ids equal the tokenizer's, and sequences are full and without gaps."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from ringscope.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def test_words_make_up_texts(vocabulary):
    """Odd texts made up for the test."""
    encoder = packing.word_encoder(vocabulary)
    whole = encoder.tokenizer
    odd = ["", " ", "a\x1cb \x1f c\x0bd", "It's  they'LL 's ' s", "á e ́x", "ΑΣ ΑΣ.\nΣ", "<|endoftext|> <|start oftext|>", "日本語　テ\u0085x\x1cy z\xa0w", "İstanbul ﬁn ǅ", "x" * 300 + "\t1234 5", "\x00 a\x00b", "🙂👩‍👩‍👧 ok"]
    rng = random.Random(1)
    odd += ["".join(rng.choice("aB'sΣ̧́ \n\t1²½é日.,-<|>​ୗ가") for _ in range(80)) for _ in range(300)]
    odd += ["|", "a|b || |", "x | y"]
    for text, ids in zip(odd, encoder.encode([t.encode() for t in odd]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def best_total(room: int, lengths: list[int]) -> int:
    totals = {0}
    for length in lengths:
        totals |= {t + length for t in totals if t + length <= room}
    return max(totals)


def test_each_sequence_is_as_full_as_can_be():
    rng = random.Random(2)
    for _ in range(60):
        room, lengths = rng.randint(1, 60), sorted((rng.randint(1, 40) for _ in range(rng.randint(0, 9))), reverse=True)
        used = packing.fullest(room, {k: lengths.count(k) for k in dict.fromkeys(lengths) if k <= room})
        assert sum(k * n for k, n in used.items()) == best_total(room, lengths)
        assert all(n <= lengths.count(k) for k, n in used.items())
    assert packing.lay_out({6: 3, 4: 3, 5: 2}, 10).total == 4
    assert packing.lay_out({}, 10).total == 0


@pytest.mark.parametrize("part_rows", [200_000, 7])
def test_documents_are_packed_whole(spark, vocabulary, part_rows, monkeypatch):
    monkeypatch.setattr(packing, "PART_ROWS", part_rows)
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["tam", "Lo", "viré", "ban", "12"]) for _ in range(n))
    texts = [None, "", " ", *["same words here"] * 40, *[say(rng.randint(1, 60)) for _ in range(200)], say(1000)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no id", ""), (3, "same words here", ""), (3, "same words here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    found = packing.pack_documents(docs, vocabulary, 64).collect()
    whole = packing.word_encoder(vocabulary).tokenizer
    for i in {*range(len(texts))} - {3}:
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [64 * k for k in range(len(own))] and all(r.length == 64 for r in own[:-1])
    used: dict[int, list] = {}
    for r in found:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in found)
    assert len(used) <= -(-total // 64) + 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
