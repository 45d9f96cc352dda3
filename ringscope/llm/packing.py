"""Pack token sequences into as few full-length training sequences as possible.

Packing follows the minimum bin slack rule: each sequence takes the combination
of pieces that leaves the least room. The longest piece left is in it, since it
has to go somewhere, and a subset-sum search over the lengths that are left,
with one bit for every total that can be reached, finds the fullest rest.

Only lengths matter for that, and there are no more of them than a sequence has
places. So the search works on the number of pieces of each length, whatever
the size of the corpus, and repeats a combination while there are pieces for
it. Pieces are then numbered within their length and take their places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import write_shared
from ringscope.llm.text_arrays import text_slices

CAPACITY = 4096
END_ID = 1
# Pieces numbered in one go; a more frequent length is numbered in several parts.
PART_ROWS = 200_000
# Words and their bytes that a task remembers, in each of two halves.
KNOWN_WORDS = 150_000
KNOWN_BYTES = 16 << 20
# Words given to the tokenizer as one text, and what stands between them.
JOINED_WORDS = 1000
BAR = b"|"
# The tokenizer parts a letter from these, so that they can be words of their own.
PUNCTUATION = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")
# Bytes of text encoded together.
SLICE_BYTES = 2 << 20


class WordEncoder:
    """Token ids of texts, word by word. No token of the vocabulary spans white
    space, so a text's ids are those of its words, and most words come again."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.model = self.tokenizer.model
        (self.bar,) = self.tokenizer.encode(BAR.decode(), add_special_tokens=False).ids
        self.recent: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.size = 0

    def _look_up(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words, many at a time: a bar between two words is a token of its own."""
        # A word of plain letters goes through the tokenizer's other steps unchanged.
        found = {w: np.array([t.id for t in self.model.tokenize(w.decode())], "<u4").tobytes() for w in words if w.isalpha()}
        found |= {w: np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes() for w in words if BAR in w}
        words = [w for w in words if w not in found]
        for first in range(0, len(words), JOINED_WORDS):
            part = words[first : first + JOINED_WORDS]
            (joined,) = self.tokenizer.encode_batch_fast([b" | ".join(part).decode()], add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            bars = (4 * np.flatnonzero(ids == self.bar)).tolist()
            packed = ids.tobytes()
            found.update(zip(part, (packed[a:b] for a, b in zip([0, *(x + 4 for x in bars)], [*bars, len(packed)], strict=True)), strict=True))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids, little-endian and unsigned, of 32 bits each, of UTF-8 texts."""
        # Bytes are split at ASCII white space alone; lower() changes A-Z alone, as the tokenizer does.
        split = [PUNCTUATION.sub(b" ", text.lower()).split() for text in texts]
        new = set().union(*split) - self.recent.keys()
        again = new & self.earlier.keys()
        self.recent.update({w: self.earlier[w] for w in again})
        self.recent.update(self._look_up(list(new - again)))
        packed = [b"".join([self.recent[w] for w in text]) for text in split]
        self.size += sum(map(len, new))
        if len(self.recent) > KNOWN_WORDS or self.size > KNOWN_BYTES:  # words that don't come again are forgotten
            self.recent, self.earlier, self.size = {}, self.recent, 0
        return packed


@cache
def word_encoder(content: bytes) -> WordEncoder:
    """One encoder per process."""
    return WordEncoder(content)


def encode_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, tokens) for rows (doc_id, text): each text's
    ids and one `end_id`, cut where they are longer than `capacity`. `tokenizer`
    is the content of a tokenizer's JSON file. A null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "tokens"]
        for batch in batches:
            for first, _, data, offsets in text_slices(batch, limit=SLICE_BYTES):
                data = data.tobytes()
                texts = encoder.encode([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                rows, pieces = [], []
                for row, ids in enumerate(texts, first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append((row, piece, at // 4))
                        pieces.append(ids[at : at + 4 * capacity])
                place, number, start = np.array(rows, np.int64).T
                length = np.array([len(p) // 4 for p in pieces], np.int64)
                columns = [batch.column("doc_id").take(pa.array(place)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary())]
                yield pa.record_batch(columns, names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, tokens binary"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How often to take each length so that the total is the largest up to `room`;
    `counts` has the pieces of each length, longest first. Bit i of a bit set
    says that the total i can be reached."""
    reach, goal, steps = 1, 1 << room, []
    for length, n in counts.items():
        left, take = min(n, room // length), 1
        while left and not reach & goal:
            take = min(take, left)
            grown = (reach | (reach << (take * length))) & (2 * goal - 1)
            if grown != reach:
                steps.append((length, take, reach))
                reach = grown
            left, take = left - take, 2 * take
        if reach & goal:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= take * length
    return used


@dataclass(frozen=True)
class Layout:
    """Where the pieces of each length go. Row i holds for the pieces of
    lengths[i], from the firsts[i]-th on: they lie in sequences from sequences[i],
    times[i] in each, one after another from offsets[i]."""

    lengths: np.ndarray
    firsts: np.ndarray
    times: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    total: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the number-th piece of each length, from 0."""
        at = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            own = np.flatnonzero(length == one)
            rows = slice(*np.searchsorted(self.lengths, [one, one + 1]))
            at[own] = rows.start + np.searchsorted(self.firsts[rows], number[own], "right") - 1
        turn, slot = np.divmod(number - self.firsts[at], self.times[at])
        return self.sequences[at] + turn, self.offsets[at] + slot * length


def lay_out(counts: dict[int, int], capacity: int = CAPACITY) -> Layout:
    """Combine pieces, given as {length: number}, into sequences of at most `capacity`."""
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    placed, rows, total = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        rest = {k: n - (k == longest) for k, n in left.items() if k <= capacity - longest}
        used = fullest(capacity - longest, rest)
        used[longest] = used.get(longest, 0) + 1
        repeats, offset = min(left[k] // n for k, n in used.items()), 0
        for length in sorted(used, reverse=True):
            rows.append((length, placed[length], used[length], total, offset))
            offset += length * used[length]
            placed[length] += repeats * used[length]
            left[length] -= repeats * used[length]
            if not left[length]:
                del left[length]
        total += repeats
    return Layout(*np.array(sorted(rows), np.int64).reshape(-1, 5).T, total)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with sequence_id (long, from 0) and offset (long, gapless from 0).

    Rows have doc_id, piece and length, from 1 to `capacity`; their other
    columns stay, but for earlier ones of these two names. Equal rows are
    pieces of their own. The rows are read several times, so give stored ones."""
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    layout = lay_out(counts, capacity)
    split = F.array(*[F.lit(counts.get(length, 0) // PART_ROWS + 1) for length in range(capacity + 1)])
    part = F.pmod(F.xxhash64("doc_id", "piece"), split[F.col("length").cast("int")]).cast("int")
    marked = pieces.withColumn("__part", part)
    sizes = marked.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["length", "__part"])
    # At most `capacity` rows and one for every PART_ROWS pieces.
    sizes["first"] = sizes.groupby("length")["n"].cumsum() - sizes["n"]
    keys = sizes["length"].to_numpy(np.int64) << 32 | sizes["__part"].to_numpy(np.int64)
    shipped = pieces.sparkSession.sparkContext.broadcast((layout, keys, sizes["first"].to_numpy(np.int64)))

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, keys, firsts = shipped.value
        for batch in batches:
            length, part, number = (batch[c].to_numpy().astype(np.int64) for c in ("length", "__part", "__number"))
            sequence, offset = layout.place(length, firsts[np.searchsorted(keys, length << 32 | part)] + number - 1)
            yield pa.record_batch([*[batch[c] for c in names], pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    numbered = marked.withColumn("__number", F.row_number().over(Window.partitionBy("length", "__part").orderBy("doc_id", "piece")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, tokens, sequence_id, offset) of all rows (doc_id, text)."""
    return pack(write_shared(encode_pieces(docs, tokenizer, capacity), "packing-pieces"), capacity)
