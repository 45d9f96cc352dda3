"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Texts are cut where white space follows other characters; no match of the
split pattern crosses such a point. Each distinct cut within a task is matched
once, and its pieces are encoded by a recursive query: every step joins the
neighbouring tokens of each piece with the merge table and contracts the
leftmost pair of lowest rank, until no pair is left. Decoding joins distinct
runs of ids with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.llm.text_arrays import SPACE, span_hashes, text_slices
from ringscope.llm.tokenizer import SPLIT_PATTERN, encoding, parse_ranks, read_rank_file

# Pieces that one recursive query encodes.
QUERY_PIECES = 20_000
# A step contracts one pair of a piece, so a piece's steps grow with its
# length. Longer pieces, such as a ruler of a thousand dashes, are left to tiktoken.
LONGEST_PIECE = 256
# Distinct spans a task remembers before it starts anew.
REMEMBERED = 1_000_000

ENCODE_SQL = """
WITH RECURSIVE state(piece, tokens) USING KEY (piece) AS (
    SELECT piece, tokens FROM pieces
    UNION ALL
    SELECT s.piece, s.tokens[:first % 65536 - 1] || [(first // 65536)::INTEGER] || s.tokens[first % 65536 + 2:]
    FROM state s JOIN (
        SELECT piece, min(merges.merged::BIGINT * 65536 + position) AS first
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS position, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b
            FROM state WHERE len(tokens) > 1
        ) pairs
        JOIN merges ON merges.a = pairs.a AND merges.b = pairs.b
        GROUP BY piece
    ) best ON best.piece = s.piece
)
SELECT piece, tokens FROM state
"""

DECODE_SQL = """
SELECT run, unhex(string_agg(vocabulary.bytes, '' ORDER BY position)) AS bytes
FROM runs JOIN vocabulary ON vocabulary.token = runs.token GROUP BY run ORDER BY run
"""


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """firsts[0], firsts[0] + 1, ... for counts[0] numbers, then from firsts[1] on, and so forth."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Remembered:
    """Values of distinct spans, computed once for each span of a task."""

    def __init__(self, compute: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], kind: type):
        self.compute, self.kind = compute, kind
        self.clear()

    def clear(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.bounds = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def expand(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spans' values one after another, and where each span's begin and end."""
        if len(self.known) > REMEMBERED:
            self.clear()
        codes, hashes = pd.factorize(span_hashes(data, starts, ends))
        first = np.empty(len(hashes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            flat, lengths = self.compute(data, starts[first[new]], ends[first[new]])
            place = np.arange(len(lengths)) + len(self.bounds) - 1
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
            self.flat = np.concatenate([self.flat, flat])
            known, places = np.concatenate([self.known, hashes[new]]), np.concatenate([self.place, place])
            order = np.argsort(known)
            self.known, self.place = known[order], places[order]
        index = self.place[np.searchsorted(self.known, hashes)][codes] if len(hashes) else codes
        counts = self.bounds[index + 1] - self.bounds[index]
        return self.flat[_ranges(self.bounds[index], counts)], np.concatenate([[0], np.cumsum(counts)])


class Codec:
    """Encodes and decodes within one task; holds the tables in an in-process DuckDB."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        self.ranks, self.content, self.pattern = parse_ranks(ranks), ranks, pattern
        self.find = regex.compile(pattern).findall
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1")
        self.db.execute("SET memory_limit = '400MB'")

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def prepare_encoding(self) -> None:
        """All pairs of tokens whose bytes together are a token; its rank is the pair's."""
        ranks = self.ranks
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        a, b, merged = zip(*(s for s in splits if s[0] is not None and s[1] is not None), strict=True)
        self._table("merges", a=pa.array(a, pa.int32()), b=pa.array(b, pa.int32()), merged=pa.array(merged, pa.int32()))

    def prepare_decoding(self) -> None:
        tokens = pa.array(self.ranks.values(), pa.int32())
        self._table("vocabulary", token=tokens, bytes=pa.array([t.hex() for t in self.ranks]))
        self.opens = np.zeros(max(self.ranks.values()) + 1, bool)
        self.opens[[rank for t, rank in self.ranks.items() if SPACE[t[0]]]] = True

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' tokens one after another, and each piece's number of tokens."""
        whole = [self.ranks.get(piece, -1) for piece in pieces]
        flats, orders = [], []
        open_ = np.flatnonzero(np.array(whole, np.int64) < 0)
        lengths = np.array([len(pieces[i]) for i in open_], np.int64)
        for i in open_[lengths > LONGEST_PIECE]:
            flats.append(np.array(encoding(self.content, self.pattern).encode_ordinary(pieces[i].decode()), np.int32))
            orders.append(np.full(len(flats[-1]), i))
        open_ = open_[lengths <= LONGEST_PIECE]
        for at in range(0, len(open_), QUERY_PIECES):
            part = open_[at : at + QUERY_PIECES]
            raw = [pieces[i] for i in part]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int32)
            tokens = self.single[np.frombuffer(b"".join(raw), np.uint8)]
            self._table("pieces", piece=pa.array(part.astype(np.int32)), tokens=pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)))
            for batch in self.db.sql(ENCODE_SQL).to_arrow_table().to_batches():
                found = batch.column("tokens")
                flats.append(found.flatten().to_numpy())
                orders.append(np.repeat(batch.column("piece").to_numpy(), found.value_lengths().to_numpy()))
        single = np.flatnonzero(np.array(whole, np.int64) >= 0)
        flat = np.concatenate([np.array(whole, np.int32)[single], *flats])
        order = np.concatenate([single, *orders]).astype(np.int64)
        counts = np.bincount(order, minlength=len(pieces))
        return flat[np.argsort(order, kind="stable")], counts

    def encode_cuts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and token counts of distinct cuts. Cuts that begin with white
        space can be matched in one go: no match reaches into the next one."""
        raw = data.tobytes()
        joined = SPACE[data[starts]]
        order = np.concatenate([np.flatnonzero(~joined), np.flatnonzero(joined)])
        spans = list(zip(starts[order].tolist(), ends[order].tolist(), strict=True))
        alone = int((~joined).sum())
        found = [self.find(raw[a:b].decode()) for a, b in spans[:alone]]
        found.append(self.find(b"".join(raw[a:b] for a, b in spans[alone:]).decode()))
        codes, distinct = pd.factorize(np.array([p for f in found for p in f], object))
        pieces = [p.encode() for p in distinct]
        flat, counts = self.encode_pieces(pieces)
        begins = np.concatenate([[0], np.cumsum(counts)])
        sizes = np.array([len(p) for p in pieces], np.int64)[codes]
        # Pieces lie in the cuts' order, so their bytes tell where each cut ends.
        owner = np.searchsorted(np.cumsum(ends[order] - starts[order]), np.cumsum(sizes) - sizes, "right")
        tokens = flat[_ranges(begins[:-1][codes], counts[codes])]
        per_cut = np.bincount(owner, counts[codes], len(order)).astype(np.int64)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        firsts = np.cumsum(per_cut) - per_cut
        return tokens[_ranges(firsts[back], per_cut[back])], per_cut[back]

    def decode_runs(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and numbers of bytes of distinct runs of ids."""
        counts = ends - starts
        bounds = np.concatenate([[0], np.cumsum(counts)])
        position = np.arange(bounds[-1])
        self._table(
            "runs",
            run=pa.array(np.repeat(np.arange(len(starts), dtype=np.int32), counts)),
            position=pa.array(position.astype(np.int32)),
            token=pa.array(ids[_ranges(starts, counts)].astype(np.int32)),
        )
        found = self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist()
        return np.frombuffer(b"".join(found), np.uint8), np.array([len(b) for b in found], np.int64)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans between the points where white space follows another character,
    and each text's first span. Points after what may be the end of a wide
    space (U+0085, U+00A0, U+1680, U+2000 and on, U+3000) are passed over."""
    space = SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = np.zeros(len(data), bool)
    wide[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    wide[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & ((data[1:-1] == 0x9A) | (data[1:-1] == 0x80) | (data[1:-1] == 0x81))
    cut[1:] &= ~wide[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def _binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(key, tokens): each row's whole text as token ids, packed as
    little-endian unsigned 32-bit integers. A null or empty text has none.
    Special tokens' names are ordinary text. `pattern` must not match across a
    point where white space follows another character."""
    content = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(content.value, pattern)
        codec.prepare_encoding()
        memory = Remembered(codec.encode_cuts, np.int32)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch):
                starts, firsts = _cuts(data, offsets)
                tokens, bounds = memory.expand(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts)
                yield pa.record_batch([batch.column(0)[row:end], _binary(tokens.astype("<u4"), bounds[firsts] * 4)], names=[key, "tokens"])

    return rows.mapInArrow(encode, f"`{key}` {rows.schema[key].dataType.simpleString()}, tokens binary")


def decode_tokens(encoded: DataFrame, tokens: str = "tokens", rank_file: str | None = None) -> DataFrame:
    """`encoded` with `bytes`, the decoded bytes of packed token ids. Null
    tokens give null, none give no bytes; an unknown id is an error."""
    content = encoded.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))
    kept = [c for c in encoded.columns if c != "bytes"]
    rows = encoded.select(*kept)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(content.value)
        codec.prepare_decoding()
        memory = Remembered(codec.decode_runs, np.uint8)
        known = np.zeros(len(codec.opens), bool)
        known[list(codec.ranks.values())] = True
        for batch in batches:
            for row, end, data, offsets in _token_slices(batch.column(tokens)):
                ids, bounds = data.view("<u4"), offsets // 4
                if len(ids) and not (ids.max() < len(known) and known[ids].all()):
                    raise ValueError("a token id is not in the vocabulary")
                opens = codec.opens[ids]
                opens[bounds[:-1][bounds[:-1] < len(ids)]] = True
                starts = np.flatnonzero(opens)
                flat, ends = memory.expand(ids, starts, np.append(starts[1:], len(ids)) if len(starts) else starts)
                part = batch.slice(row, end - row)
                out = _binary(flat, ends[np.searchsorted(starts, bounds)])
                null = part.column(tokens).is_null()
                yield pa.record_batch([*part.columns, pc.if_else(null, pa.scalar(None, pa.binary()), out)], names=[*kept, "bytes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, bytes binary")


def _token_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, end, data, offsets in text_slices(pa.record_batch([column.fill_null(b"")], names=["text"])):
        yield row, end, np.ascontiguousarray(data), offsets
