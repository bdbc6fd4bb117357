"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of both ends at the same byte, the texts are cut into groups: the shortest runs of
tokens that cover the same bytes. The common ends are found by galloping: each end in the shorter
list moves a search ahead in the longer one, first in doubling steps, then by halving.

Neither tokenizer joins a single space to what stands before it, so a text is a sequence of units
that start with a space, and each distinct unit is encoded and aligned once per batch of texts.
How often two tokens overlap is counted over the whole corpus. The most frequent pairs are sent to
all tasks; the others, which few texts have, are joined.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from shelfprice.llm.common import staged, table, text_slices

COMMON_PAIRS = 1_000_000  # most pairs that are sent to all tasks, 17 bytes each
MOST_UNITS = 400_000  # remembered by a task
UNITS_AT_ONCE = 500
# A space that starts a unit: it follows something visible and is not the end.
SPLIT = re.compile(r"(?<=\S) (?!\Z)").split
# Where a byte-level tokenizer cuts a text before it joins letters.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 signs stand for
    themselves, the letters from U+0100 on for the other bytes in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_encoding(path: str) -> Encoding:
    """The byte-level BPE tokenizer of a JSON file, without special tokens.

    Its merges must be in the order of their ids, as in all files of this kind that were trained at once.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges of {path} are not in the order of their ids")
    byte = letter_bytes()
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if len(token) == 1 or i <= merged[-1]}
    return Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The places in the sorted lists `a` and `b` of the numbers that are in both."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    in_a, in_b, low, size = [], [], 0, len(b)
    for place, end in enumerate(a):
        if low == size:
            break
        if b[low] < end:
            step = 1
            while low + step < size and b[low + step] < end:
                step *= 2
            low = bisect_left(b, end, low + step // 2, min(low + step, size))
            if low == size:
                break
        if b[low] == end:
            in_a.append(place)
            in_b.append(low)
            low += 1
    return in_a, in_b


class Aligner:
    """Aligned units of texts, remembered until there are MOST_UNITS of them.

    `place` gives each unit's row in the arrays a, b (numbers of tokens), groups, whole (whether both
    tokenizers kept its bytes) and in `text`, its groups. `pair` and `owner` hold its overlapping tokens.
    """

    def __init__(self, path_a: str, path_b: str):
        self.encoding = byte_level_encoding(path_a)
        self.pieces = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * self.encoding.n_vocab
        for token in self.encoding.token_byte_values():
            self.bytes_a[self.encoding.encode_single_token(token)] = token
        self.bytes_b = [self._piece(i) for i in range(self.pieces.vocab_size())]
        self.sizes_a = np.fromiter(map(len, self.bytes_a), np.int64)
        self.sizes_b = np.fromiter(map(len, self.bytes_b), np.int64)
        # Each id as it is written in a group: inside and at the end of its side.
        self.names = [f"{i}{sign}" for side, end in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(side)) for sign in (",", end)]
        self.lengths = np.fromiter(map(len, self.names), np.int64)
        self.forget()

    def _piece(self, i: int) -> bytes:
        if self.pieces.is_byte(i):
            return bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)])
        return self.pieces.id_to_piece(i).replace("▁", " ").encode()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.text: list[str] = []
        self.a = self.b = self.groups = self.pair = self.owner = np.zeros(0, np.int64)
        self.whole = self.open = np.zeros(0, bool)

    def learn(self, units: list[str]) -> None:
        """Encode and align units that are not known yet."""
        # Those that end in a space character could run into the next one.
        apart = [u for u in units if not u or u[-1].isspace()]
        if apart:
            gone = set(apart)
            units = [u for u in units if u not in gone]
        for run in [units] * bool(units) + [[u] for u in apart]:
            self._learn(run)

    def _learn(self, run: list[str]) -> None:
        text = " " + " ".join(run)
        a = self.encoding.encode_ordinary(text)
        b = [i for ids in self.pieces.encode([" ".join(run[i:i + UNITS_AT_ONCE]) for i in range(0, len(run), UNITS_AT_ONCE)], num_threads=1) for i in ids]
        if text.encode() == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)):
            self._align(run, np.array(a, np.int64), np.array(b, np.int64))
        elif len(run) > 1:  # find out which is changed
            self._learn(run[:len(run) // 2])
            self._learn(run[len(run) // 2:])
        else:
            self._add(run, *[np.zeros(1, np.int64)] * 3, False, [""], *[np.zeros(0, np.int64)] * 2)

    def _align(self, units: list[str], a: np.ndarray, b: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, units)), np.int64, len(units)) + 1)
        in_a, in_b = map(np.array, common_ends(ends_a.tolist(), ends_b.tolist()))
        # The tokens by group, those of the first tokenizer before those of the second.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[in_a] = last_b[in_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.append(0, in_b + 1)[group_a]] = 2 * a + last_a
        names[np.arange(len(b)) + (in_a + 1)[group_b]] = 2 * (len(self.bytes_a) + b) + last_b
        written = "".join(map(self.names.__getitem__, names.tolist()))
        count = lambda marks: np.searchsorted(marks, ends, "right")
        upto_a, upto_b = count(ends_a), count(ends_b)
        written_to = np.cumsum(self.lengths[names])[upto_a + upto_b - 1].tolist()
        # A token overlaps those between the ranks of its start and its end in the other list.
        first = np.searchsorted(ends_b, ends_a - self.sizes_a[a], "right")
        often = np.searchsorted(ends_b, ends_a, "left") - first + 1
        link_a = np.repeat(np.arange(len(a)), often)
        link_b = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often) + first[link_a]
        self._add(units, np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0), np.diff(count(ends_a[in_a]), prepend=0), True,
                  [written[x:y - 1] for x, y in zip([0, *written_to], written_to)],
                  (a[link_a] << 32) + b[link_b], np.repeat(np.arange(len(units)), np.diff(upto_a, prepend=0))[link_a])

    def _add(self, units, a, b, groups, whole, texts, pair, owner) -> None:
        known = len(self.text)
        self.place.update(zip(units, range(known, known + len(units))))
        self.text += texts
        self.a, self.b, self.groups = np.append(self.a, a), np.append(self.b, b), np.append(self.groups, groups)
        self.whole = np.append(self.whole, np.full(len(units), whole))
        self.open = np.append(self.open, np.full(len(units), not units[0] or units[0][-1].isspace()))
        self.pair, self.owner = np.append(self.pair, pair), np.append(self.owner, owner + known)

    def _units(self, split: list[list[str]]) -> np.ndarray:
        units = [unit for of_text in split for unit in of_text]
        self.learn([u for u in dict.fromkeys(units) if u not in self.place])
        return np.fromiter(map(self.place.__getitem__, units), np.int64, len(units))

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all units of the texts, and the text that each belongs to. Texts that a tokenizer
        does not keep whole have no units."""
        split = [text.split(" ") if text else [] for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        unit, text = self._units(split), np.repeat(np.arange(len(texts)), sizes)
        if self.open[unit].any():  # some spaces do not start a unit
            for i in np.unique(text[self.open[unit]]):
                split[i] = SPLIT(texts[i])
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            unit, text = self._units(split), np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(text, ~self.whole[unit], len(texts)) == 0
        return unit[whole[text]], text[whole[text]]


def pair_counts(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How often a token of the first tokenizer and one of the second overlap in the texts of `documents`.

    Returns pair (the first id times 2**32, plus the second), n and best: whether no other token
    overlaps the second one more often.
    """

    most_units = MOST_UNITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = Aligner(path_a, path_b), np.zeros(0, np.int64)

        def found() -> pa.RecordBatch:
            pair, row = np.unique(aligner.pair, return_inverse=True)
            n = np.bincount(row, seen[aligner.owner], len(pair)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pair[n > 0]), pa.array(n[n > 0])], ["pair", "n"])

        for batch in text_slices(batches, "text", 4_000_000):
            if len(aligner.text) > most_units:
                yield found()
                aligner.forget()
                seen = np.zeros(0, np.int64)
            unit, _ = aligner.read(batch["text"].to_pylist())
            seen = np.pad(seen, (0, len(aligner.text) - len(seen))) + np.bincount(unit, minlength=len(aligner.text))
        yield found()

    counts = staged(documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return staged(counts.withColumn("second", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str, groups: Column | None = None) -> DataFrame:
    """Align the tokens of `documents` (doc_id, text) by the byte-level BPE file `path_a`, with a space put
    before the text, and by the SentencePiece file `path_b`.

    Returns, per row, doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping tokens of the two),
    n_best (links whose first token is the most frequent partner of the second), count_sum (over the links,
    how often the corpus has their pair) and groups: `a1,a2|b1;a3|b2`, or an expression over that column.
    Null and empty texts, and texts that a tokenizer changes, have no tokens; other columns are ignored.
    """
    counts = pair_counts(documents, path_a, path_b)
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).orderBy("pair").toArrow()
    most_units = MOST_UNITS
    shared = documents.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        pairs, often, best = shared.value
        for batch in text_slices(batches, "text", 4_000_000):
            if len(aligner.text) > most_units:
                aligner.forget()
            unit, text = aligner.read(batch["text"].to_pylist())
            place = np.minimum(np.searchsorted(pairs, aligner.pair), max(len(pairs) - 1, 0))
            known = pairs[place] == aligner.pair if len(pairs) else np.zeros(len(place), bool)
            per_unit = lambda values: np.bincount(aligner.owner[known], values, len(aligner.text))
            sums = [aligner.a, aligner.b, aligner.groups, np.bincount(aligner.owner, minlength=len(aligner.text)),
                    per_unit(best[place[known]]), per_unit(often[place[known]])]
            rare: list[list[int]] = [[] for _ in range(len(batch))]
            rare_pairs, owner = aligner.pair[~known], aligner.owner[~known]
            order = np.argsort(owner, kind="stable")
            rare_pairs, owner = rare_pairs[order], owner[order]
            for at in np.flatnonzero(np.isin(unit, owner)):
                rare[text[at]] += rare_pairs[slice(*np.searchsorted(owner, [unit[at], unit[at] + 1]))].tolist()
            names = list(map(aligner.text.__getitem__, unit.tolist()))
            ends = np.cumsum(np.bincount(text, minlength=len(batch))).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(np.bincount(text, s[unit], len(batch)).astype(np.int64)) for s in sums),
                 pa.array([";".join(names[a:b]) for a, b in zip([0, *ends], ends)]), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    aligned = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<long>")
    if groups is not None:
        aligned = aligned.withColumn("groups", groups)
    aligned = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    rare = (aligned.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
            .groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more")))
    return aligned.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over all documents of a tables folder.

    `tokenizers` is the folder of their files, by default that of the environment variable TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokenizers(
        table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
        digest).withColumnRenamed("groups", "groups_sha256")
