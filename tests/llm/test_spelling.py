"""Spelling variants against comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ringscope.llm import spelling
from ringscope.llm.shared import write_shared


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 2 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None)
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words, many of them one or two edits from others."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abÉé÷ß") for _ in range(rng.randint(4, 7))) for _ in range(300)]
    words += ["abcdefgh" * 40, "abcdefgh" * 39 + "abcdxfgh", "Straße", "strase", "straße"]
    for word in words[:150]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :]]
    chain = ["alphas", "alphaz", "alphqz", "alpwqz", "alvwqz"]  # each twice as frequent as the next
    said = [w for w in words for _ in range(rng.choice([1, 2, 3, 3, 5, 9, 20]))] + [w for i, w in enumerate(chain) for _ in range(3 << (5 - i))]
    rng.shuffle(said)
    return [None, "", " 12 ", *[rng.choice([" ", ", ", "1", "\n", "日"]).join(said[i : i + 40]) for i in range(0, len(said), 40)]]


@pytest.mark.parametrize("tile", [1024, 3])
def test_variants_equal_all_pairs(spark, texts, tile, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", tile)
    docs = spark.createDataFrame([(t, "own", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs).collect()
    wanted = plain_variants(texts)
    assert len(found) == len(wanted) and sum(n_near > 0 for _, _, _, n_near, _ in wanted.values()) > 100
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == wanted
    assert wanted["alvwqz"][1] == "alphas"


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("rare words only",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_word_rows_are_never_broadcast(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = write_shared(spelling.count_words(docs), "words")
    for rows in (spelling.tiles(spelling.blocks(words)), spelling.spelling_variants(docs)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
