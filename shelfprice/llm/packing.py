"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only the histogram of piece lengths decides which lengths go together, and it has at
most one entry per token count up to the capacity. So the packing is planned on the
driver over that histogram, whatever the size of the corpus, and the pieces themselves
are placed by Spark: each length's pieces are numbered, and a number names a slot.

The plan is a configuration linear program: choose how often to use each pattern of
lengths that fits a sequence so that every piece is covered by as few sequences as
possible. Multiplicative weights solve it: lengths covered less get a higher price,
and a knapsack dynamic program finds the patterns worth most at the current prices.
The solution is rounded down to whole sequences, and what is left is placed best fit
first, longest pieces first, into the room that is left and then into new sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import map_texts, numbered, releasing, staged, table, text_slices
from shelfprice.llm.tokens import TextEncoder

CAPACITY = 2048
END = bytes(4)  # the id 0 that closes each document
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most `capacity` tokens: where it starts in its document, its
    length and a checksum of its ids. A document's ids end with a 0, so that an empty or
    null text still makes one piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in text_slices(batches, "text", 2_000_000):
            ids, ends = encoder.encode(batch["text"])
            rows, begin = [], 0
            for doc, end in zip(batch["doc_id"].to_pylist(), ends.tolist()):
                own = ids[begin:end].tobytes() + END
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    part = own[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                begin = end
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), PIECE_TYPES)], PIECE_COLUMNS)

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_patterns(price: np.ndarray, capacity: int, wanted: np.ndarray) -> list[Counter]:
    """For each length in `wanted`, the pattern of greatest total price that holds it and fits.

    `price[n]` is the price of a piece of n tokens, 0 for lengths that do not occur.
    """
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    lengths = np.flatnonzero(price)
    values = price[lengths]
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        total = values[:fitting] + worth[room - lengths[:fitting]]
        k = int(total.argmax())
        worth[room], last[room] = total[k], lengths[k]
    found = []
    for length in wanted:
        pattern, room = Counter({int(length): 1}), capacity - int(length)
        while last[room]:
            pattern[int(last[room])] += 1
            room -= int(last[room])
        found.append(pattern)
    return found


def fractional_plan(counts: np.ndarray, rounds: int, batch: int, rate: float) -> dict[tuple, float]:
    """Patterns and how often to use each, by multiplicative weights.

    Every round prices the lengths, takes the best patterns around the `batch` lengths
    covered least, and uses each until it has covered one more `rate` of its scarcest length.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(capacity + 1)
    uses: dict[tuple, float] = defaultdict(float)
    for _ in range(rounds):
        price = np.zeros(capacity + 1)
        price[lengths] = lengths * np.exp(-(covered[lengths] - covered[lengths].min()) / rate)
        price[lengths] = np.maximum(price[lengths], 1e-12)
        order = lengths[np.argsort(covered[lengths], kind="stable")]
        for pattern in best_patterns(price, capacity, order[:batch]):
            step = rate * min(counts[n] / k for n, k in pattern.items())
            for n, k in pattern.items():
                covered[n] += step * k / counts[n]
            uses[tuple(sorted(pattern.items(), reverse=True))] += step
    return uses


def plan(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = 240, batch: int = 48,
         rate: float = 0.1) -> list[tuple[list[int], int]]:
    """Sequences that hold all pieces of `histogram` (length: count), as (lengths in order,
    number of sequences alike). The size of the result does not depend on the counts."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    groups: list[tuple[list[int], int]] = []
    if left[capacity]:
        groups.append(([capacity], int(left[capacity])))
        left[capacity] = 0
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    if left.any():
        counts = left.copy()
        uses = fractional_plan(counts, rounds, batch, rate)
        total = np.zeros(capacity + 1)
        for pattern, x in uses.items():
            for n, k in pattern:
                total[n] += k * x
        for pattern, x in uses.items():
            share = min(counts[n] / max(total[n], counts[n]) for n, _ in pattern)
            copies = min(int(x * share), *(int(left[n]) // k for n, k in pattern))
            if copies:
                for n, k in pattern:
                    left[n] -= k * copies
                lengths = [n for n, k in pattern for _ in range(k)]
                room[capacity - sum(lengths)].append((lengths, copies))
    # What rounding left over: longest first, each into the tightest room.
    rooms = sorted(room)
    for length in np.flatnonzero(left)[::-1].tolist():
        need = int(left[length])
        while need:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                lengths, copies = room[free].pop()
                fit, used = 1, min(need, copies)
                if copies > used:
                    room[free].append((lengths, copies - used))
                if not room[free]:
                    del room[free]
                    rooms.pop(at)
            else:
                free, lengths, fit = capacity, [], min(capacity // length, need)
                used = need // fit
            need -= fit * used
            rest = free - fit * length
            if not room[rest]:
                insort(rooms, rest)
            room[rest].append((lengths + [length] * fit, used))
    return groups + [group for free in sorted(room) for group in room[free]]


def place(pieces: DataFrame, groups: list[tuple[list[int], int]]) -> DataFrame:
    """Give each piece its sequence and offset: the k-th piece of a length takes the k-th
    slot for that length in `groups`."""
    slots, filled, sequence = [], Counter(), 0
    for lengths, copies in groups:
        offset = 0
        for n in lengths:
            slots.append((n, filled[n], sequence, offset))
            filled[n] += copies
            offset += n
        sequence += copies
    slots.sort()
    length, first, base, offset = (np.array(x, dtype=np.int64) for x in zip(*slots)) if slots else [np.zeros(0, np.int64)] * 4
    key = (length << 48) + first

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("_rank").to_numpy()
            at = np.searchsorted(key, (frame["length"].to_numpy() << 48) + rank, side="right") - 1
            frame["sequence_id"] = base[at] + rank - first[at]
            frame["offset"] = offset[at]
            yield frame

    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.select(*PIECE_COLUMNS, "_rank").mapInPandas(releasing(assign), f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of `documents` (doc_id, text) into sequences of `capacity` tokens.

    `tokenizer` is the path of a tokenizer file that every executor can read. Returns one row
    per piece: doc_id, piece (from 0), start, length, ids_crc32, sequence_id and offset.
    A null text counts as empty and makes a piece of one end token. Repeated rows are packed
    as often as they occur; columns other than doc_id and text are ignored; an empty table
    gives an empty result.
    """
    pieces = staged(token_pieces(documents, tokenizer, capacity), "token-pieces")
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most `capacity` rows
    return place(pieces, plan({r["length"]: r["n"] for r in counts}, capacity))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a tables folder packed with the word BPE tokenizer in $TOKENIZER_DIR."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
