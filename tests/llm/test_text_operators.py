"""Corpus operators against plain Python on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringscope.llm import bpe, fingerprints, jaccard, language_model, languages, token_counts
from ringscope.llm.text_arrays import LOWER, span_hashes, text_slices, words
from ringscope.llm.tokenizer import encoding, read_rank_file

DOCS = "doc_id long, text string, lang string, tokens string"


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    found = plain_words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, short, odd and long ones."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["tam", "lo", "Viré", "ban", "ku", "sel", "日本", "or,"]) + str(rng.randrange(60)) for _ in range(n))
    base, passage = say(120).split(), say(60)
    out: list[str | None] = [None, "", "  \n", "a", "A", "one two three four", "One two  three four", "x" * 5000, "=" * 700 + " end", "it's 'tis we'll  go　 now \n\n"]
    for _ in range(14):
        near = list(base)
        near[rng.randrange(120)] = "changed"
        out.append(" ".join(near))
    out += [" ".join(base)] * 5 + [f"{say(30)} {passage} {say(30)}" for _ in range(12)] + [say(n) for n in (3, 5, 6, 7, 8, 9, 40, 30_000)]
    for n in range(5, 30):  # small sets that differ by one word at either end
        text = say(n)
        out += [text, text + " more", "first " + text]
    # A passage that makes up most of each text; those with few words of their own link.
    return out + [f"{say(n)} {passage}" for n in range(1, 26, 2)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "clashing name") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, texts[12], None, None)], DOCS).repartition(3)


def test_word_spans_equal_the_pattern(texts):
    for row, end, data, offsets in text_slices(pa.record_batch({"text": texts})):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets)
        found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
        assert [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])] == [plain_words(t) for t in texts[row:end]]
        assert len(set(zip(found, span_hashes(data, starts, ends).tolist()))) == len(set(found))


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [plain_shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted((str(r.doc_id), len(s), first[g]) for r, s, g in zip(rows, sets, group))
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect())
    assert got == want


def test_near_duplicates_without_heads_are_the_same(docs, monkeypatch):
    monkeypatch.setattr(jaccard, "ROUNDS", 0)
    test_near_duplicates_equal_brute_force(docs)


def test_documents_without_own_ids_are_kept(spark):
    say = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(None, say("a")), (None, say("b")), (7, say("c")), (7, say("d")), (3, say("d")), (None, say("d")), (9, say("e")), (9, say("e"))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", None), ("b", None), ("c", 7), ("d", 3), ("e", 9)]


def test_parity_bits_rule_out_no_link():
    rng = np.random.default_rng(5)
    for size in (3, 20, 300):
        values = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        for drop in range(0, size, max(1, size // 20)):
            a, b = np.unique(values[:size]), np.unique(values[drop : size + drop // 3])
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 75 * (len(a) + len(b) - shared):
                assert jaccard.may_link(jaccard.parity_bits(a), jaccard.parity_bits(b), len(a) + len(b))


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    encoder = encoding(read_rank_file())
    encoded = bpe.encode_texts(docs)
    for row in bpe.decode_tokens(encoded).join(docs.dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == encoder.encode_ordinary(row.text or "")
        assert row.bytes.decode() == (row.text or "")
    assert encoded.count() == docs.count()


def test_unknown_token_is_an_error(spark):
    bad = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x00"))], "doc_id long, tokens binary")
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode_tokens(bad).collect()


def test_length_histogram_answers_every_limit(spark, docs):
    lengths = [len(encoding(read_rank_file()).encode_ordinary(r.text or "")) for r in docs.collect()]
    histogram = token_counts.length_histogram(token_counts.encoded_lengths(docs)).cache()
    assert sum(r.docs for r in histogram.collect()) == len(lengths)
    limits = [0, 1, 5, 64, 4096, max(lengths), 10**7]
    answers = token_counts.answer_limits(histogram, spark.createDataFrame([(n,) for n in limits], "limit long"))
    for row in answers.collect():
        assert row.docs_fitting == sum(n <= row.limit for n in lengths)
        assert row.truncated_tokens == sum(min(n, row.limit) for n in lengths)
    assert token_counts.length_at_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_sketches_estimate_and_merge(texts):
    known = [plain_shingles(t) for t in texts]
    sketches = fingerprints.sketch_texts(pa.array(texts))
    for i, a in enumerate(known):
        assert fingerprints.distinct_shingles(sketches[i]) == pytest.approx(len(a), rel=0.3)
        for j in range(0, len(known), 7):
            b = known[j]
            assert fingerprints.resemblance(sketches[i], sketches[j]) == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)
    whole = fingerprints.sketch_texts(pa.array(["a b c d e f g h i"]))[0]
    parts = fingerprints.sketch_texts(pa.array(["a b c d e f g", "d e f g h i"]))
    assert (fingerprints.merge(*parts) == whole).all()
    assert fingerprints.containment(parts[0], whole) == 1.0


def test_merged_fingerprints_are_those_of_the_whole(spark):
    parts = spark.createDataFrame([(1, "a b c d e f g"), (1, "d e f g h i"), (2, None)], "doc_id long, text string")
    merged = {r.doc_id: r.fingerprint for r in fingerprints.merge_fingerprints(fingerprints.fingerprint(parts), "doc_id").collect()}
    assert merged[1] == fingerprints.to_text(fingerprints.sketch_texts(pa.array(["a b c d e f g h i"]))[0])
    assert merged[2] == ""


def test_next_document_in_descending_order(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 20)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text or ""))
    got = fingerprints.compare_with_next(docs).collect()
    want = []
    for i, row in enumerate(rows):
        text, after = row.text or "", rows[(i + 1) % len(rows)].text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        want.append((str(row.doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    parts = {"xa": ["zor", "mek", "tul", "grik"], "xb": ["ália", "oné", "usse", "ère"], "xc": ["нов", "ска", "ето"]}
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30)), lang, "") for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    model = languages.fit(docs.where("doc_id < 60"), rows=20, landmarks=5)
    assert languages.predict(docs.where("doc_id >= 60"), model).where("lang != lang_pred").count() == 0
    odd = spark.createDataFrame([(1, None, None, ""), (2, "", None, ""), (3, "123 !!", None, ""), (4, "zormek " * 50_000, None, "")], DOCS)
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in languages.predict(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == "xa" and 0 < found[4][1] <= 1
    nothing = languages.fit(odd)
    assert {(r.lang_pred, r.lang_score) for r in languages.predict(odd, nothing).collect()} == {("und", 0.0)}
    assert languages.predict(docs.limit(0), model).count() == 0
    clashing = languages.predict(docs.limit(2).withColumnRenamed("tokens", "lang_pred"), model)
    assert clashing.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score"] and clashing.where("lang != lang_pred").count() == 0


def test_copies_do_not_crowd_a_language_out(spark):
    """Made-up texts: one language has few texts, one of them copied very often."""
    texts = [(f"{chr(97 + i)}{chr(97 + j)} gamo", "xa") for i in range(5) for j in range(8)]
    copies = spark.range(200_000).select(F.lit("zz gamo").alias("text"), F.lit("xa").alias("lang"))
    docs = spark.createDataFrame([*texts, ("pilu tere", "xb")], "text string, lang string").unionByName(copies)
    assert languages.fit(docs, rows=20, landmarks=5).languages == ["xa", "xb"]


def test_byte_chances_add_up_to_one():
    """After any context, the 256 bytes and one spare symbol share all probability."""
    learned = np.frombuffer(b"the then there than other", np.uint8)
    grams, n = np.unique(language_model.text_grams(learned, np.array([0, len(learned)])), return_counts=True)
    for context in (b"th", b"the", b"xthe", b"qq", b""):
        packed = np.uint64(int.from_bytes(context[::-1].ljust(language_model.ORDER, b"\xff") + b"\0", "big"))
        asked = packed | np.arange(256, dtype=np.uint64)
        every = np.union1d(grams, asked)
        counts = np.zeros(len(every), np.int64)
        counts[np.searchsorted(every, grams)] = n
        import pandas as pd

        low = pd.DataFrame({"ctx": (grams >> np.uint64(40)).astype(np.int64), "sym": (grams & np.uint64(255)).astype(np.int64), "n": n})
        pairs = low.groupby(["ctx", "sym"], as_index=False)["n"].sum()
        chances = language_model.log_probabilities(every, counts, pairs, pairs.groupby("sym", as_index=False)["n"].sum())
        total = (10.0 ** chances[np.searchsorted(every, asked)]).sum()
        spare = 1 / (257 - low["sym"].nunique())
        assert 1 - spare <= total <= 1 + 1e-9


def plain_byte_score(text: str, learned: list[str]) -> float:
    """log10 probability of a text and its end, byte by byte from up to ORDER bytes before."""
    order = language_model.ORDER
    coded = lambda t: b"\xff" * order + t.lower().encode() + b"\xff"
    after: dict[bytes, dict[int, int]] = {}
    for known in map(coded, learned):
        for i in range(order, len(known)):
            for k in range(order + 1):
                followers = after.setdefault(known[i - k : i], {})
                followers[known[i]] = followers.get(known[i], 0) + 1
    score, data = 0.0, coded(text)
    for i in range(order, len(data)):
        gone: set[int] = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in after.get(data[i - k : i], {}).items() if s not in gone}
            if left:
                score += np.log10(left.get(data[i], len(left)) / (sum(left.values()) + len(left)))
            if data[i] in left:
                break
            gone |= set(left)
        else:
            score -= np.log10(257 - len(after[b""]))
    return score


def test_every_byte_is_scored_from_the_running_text(spark):
    learned = ["red  house", "red house", "red house", "blue boat", "Blue bird", "old boat", "", "é"]
    asked = ["red house", "red boat", "blue house", "house red", "blue  boat ", "Zebra", "", "è"]
    rows = [(i, t, i < len(learned)) for i, t in enumerate(learned + asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    for row in language_model.score(docs, language_model.train(docs)).collect():
        assert row.score == pytest.approx(plain_byte_score(rows[row.doc_id][1], learned), rel=1e-5)


def test_probabilities_of_texts_add_up_to_no_more_than_one(spark):
    """Made-up texts that part after three words with a passage behind them."""
    learned = ["aa bb c6 dd", "aa bb c6 ", "aa bb c6", "aa bb c6 dd ee"]
    asked = [*learned, "aa bb c6  ", "aa bb c6\ndd", "aa bb c6 dd ", "aa bb", "aa bb c7 dd", ""]
    rows = [(i, t, True) for i, t in enumerate(learned * 100)] + [(1000 + i, t, False) for i, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {r.doc_id: 10**r.score for r in language_model.score(docs, language_model.train(docs)).collect()}
    assert 0.9 < sum(found[1000 + i] for i in range(len(asked))) <= 1 + 1e-6


def test_base_score_and_learned_passages(docs):
    marked = docs.select("doc_id", "text", (F.coalesce(F.col("doc_id"), F.lit(0)) % 5 != 1).alias("train"))
    rows = marked.collect()
    counts: dict[str, int] = {}
    for row in rows:
        for token in [*plain_words(row.text), ""] if row.train else []:
            counts[token] = counts.get(token, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    model = language_model.train(marked)
    assert (model.tokens, model.vocabulary) == (total, kinds)
    got = sorted(language_model.score(marked, model).collect(), key=lambda r: (str(r.doc_id), r.n_tokens))
    for row, mine in zip(sorted(rows, key=lambda r: (str(r.doc_id), len(r.text or ""))), got, strict=True):
        tokens = [*plain_words(row.text), ""]
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert (mine.n_tokens, mine.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert mine.base_score == pytest.approx(base)
        assert mine.score < 0
    copy = next(r for r in got if r.doc_id == 26)  # held out, but its copies were learned
    assert copy.score > 0.5 * copy.base_score


@pytest.mark.parametrize("operator", [
    jaccard.near_duplicates,
    bpe.encode_texts,
    fingerprints.compare_with_next,
    lambda d: token_counts.length_histogram(token_counts.encoded_lengths(d)),
    lambda d: language_model.score((marked := d.withColumn("train", F.lit(True))), language_model.train(marked)),
])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
