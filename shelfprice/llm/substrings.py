"""Removal of long byte strings that occurred earlier in the corpus.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier. Suffix arrays find
such strings, but sorting every suffix of a corpus would move it many times over. So the corpus
is first cut where equal text is cut alike:

1. Every window of LENGTH bytes has an anchor, its SEED-byte piece with the smallest hash. Windows
   in a row with one anchor form a fragment. Equal windows have equal anchors.
2. Fragments meet by anchor. An anchor that occurs once has no repeats. Of equal fragments all but
   the earliest are repeats. Only anchors with different fragments are left to compare.
3. The text of those is gathered by anchor and its suffixes are sorted in two stages; neighbours
   with a common prefix of LENGTH bytes are the repeated windows.

Anchors with very many different fragments, such as a common phrase in varying surroundings, are
compared window by window instead, each window under its own hash, so that no task gets them all.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import staged, table, text_slices
from shelfprice.llm.suffixes import Fragments, repeated_starts

LENGTH = 100
SEED = 26
SEGMENT = 1 << 19  # bytes hashed at once; longer texts are cut with an overlap
MOST_FRAGMENTS = 20_000  # different fragments of an anchor that are compared in one task
MOST_ROWS = 20_000  # of one batch of fetched fragments or windows
SORTED_BYTES = 1_000_000
NO_ID = (1 << 63) - 1

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
# A place in a document: 23 bits of a checksum that tells texts with one id apart, 32 bits of
# the start and 8 bits of the number of windows.
PLACE = "doc long, at long"


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    result = np.ones(n, np.uint64)
    result[1:] = base % (1 << 64)
    return np.multiply.accumulate(result)


POWERS = {"up": powers(BASE, SEGMENT * 2), "down": powers(pow(BASE, -1, 1 << 64), SEGMENT * 2)}


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any piece of a byte string, from sums over its bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * POWERS["up"][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * POWERS["down"][start])


def fragments_of(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The fragments of texts of the given sizes, joined in `data`: start, number of windows, anchor
    hash and content hash. A fragment stays within one text."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(data)
    seeds = np.arange(len(data) - SEED + 1)
    seed_hash = hashes.of(seeds, seeds + SEED)
    best = (seed_hash & ~np.uint64((1 << 24) - 1)) | seeds.astype(np.uint64)
    width, span = LENGTH - SEED + 1, 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    best = np.minimum(best[:n], best[width - span:width - span + n])
    anchor = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[:n] == text[LENGTH - 1:]
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:n] != text[:n - 1])) & inside)
    stops = np.flatnonzero(inside & np.append((anchor[1:] != anchor[:-1]) | ~inside[1:], True)) + 1
    content = hashes.of(begins, stops + LENGTH - 1)
    return begins, stops - begins, seed_hash[anchor[begins]].view(np.int64), content.view(np.int64)


def text_id(data: bytes) -> int:
    return (zlib.crc32(data) & ((1 << 23) - 1)) << 40


def corpus_fragments(documents: DataFrame) -> DataFrame:
    """anchor, content, doc and at of every fragment of `documents` (doc, text)."""

    def emit(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.fromiter((len(p[2]) for p in pieces), np.int64, len(pieces))
        start, n, anchor, content = fragments_of(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), sizes)
        first = np.cumsum(sizes) - sizes
        piece = np.searchsorted(first, start, side="right") - 1
        # Empty pieces share their start with the next one, which the search finds.
        doc, at = (np.fromiter((p[i] for p in pieces), np.int64, len(pieces)) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, content, doc[piece], at[piece] + ((start - first[piece]) << 8) + n)],
            ["anchor", "content", "doc", "at"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SEGMENT):
            pieces, size = [], 0
            for doc, data in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for at in range(0, len(data or b"") - LENGTH + 1, SEGMENT):
                    part = data[at:at + SEGMENT + LENGTH - 1]
                    if size + len(part) > 3 * SEGMENT // 2 and pieces:
                        yield emit(pieces)
                        pieces, size = [], 0
                    pieces.append((doc, text_id(data) + (at << 8), part))
                    size += len(part)
            if pieces:
                yield emit(pieces)

    return documents.mapInArrow(cut, f"anchor long, content long, {PLACE}")


def compared(fragments: DataFrame) -> DataFrame:
    """Fragments whose anchor occurs again: doc, at, anchor and `open`. Those that repeat an earlier
    fragment wholly are not open; the earliest of each content is, if its anchor has others."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Carried over: the earliest fragment of the last content, whether its anchor has others,
        # and whether the fragment has been returned.
        carried, others = None, False
        for frame in frames:
            if not len(frame):
                continue
            known = carried is not None
            if known:
                frame = pd.concat([carried, frame], ignore_index=True)
            anchor, content = frame["anchor"].to_numpy(), frame["content"].to_numpy()
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            earliest = new_anchor | np.append(True, content[1:] != content[:-1])
            first = np.maximum.accumulate(np.where(earliest, np.arange(len(earliest)), 0))
            doc, at = frame["doc"].to_numpy(), frame["at"].to_numpy()
            itself = ~earliest & (doc == doc[first]) & (at == at[first])  # from a repeated row
            group = np.cumsum(new_anchor) - 1
            varied = np.bincount(group, earliest) > 1
            returned = known and others
            varied[0] |= returned
            keep = ~itself & (~earliest | varied[group])
            keep[0] &= not returned
            yield frame.assign(open=earliest)[keep][["doc", "at", "anchor", "open"]]
            last = int(np.flatnonzero(earliest)[-1])
            carried, others = frame.iloc[last:last + 1], bool(varied[-1])

    ordered = fragments.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "at")
    return ordered.mapInPandas(meet, f"{PLACE}, anchor long, open boolean")


def with_places(documents: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """doc, text and `places`, the list of each document's rows of `places`; a document has at most one for each byte."""
    lists = places.groupBy("doc").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "doc"])).alias("places"))
    return documents.join(lists, "doc", how)


def repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows (doc, at) of some fragments (doc, at, data)."""
    fragments = Fragments(rows["data"].tolist())
    doc, at = rows["doc"].to_numpy(), rows["at"].to_numpy()
    sizes = fragments.ends - fragments.starts + 1
    within = np.arange(len(fragments.text)) - np.repeat(fragments.starts, sizes)
    position = np.repeat(at & ~255, sizes) + (within << 8)
    owner = np.repeat(doc, sizes)
    order = np.lexsort((position, owner))
    new = np.append(True, (np.diff(position[order]) != 0) | (np.diff(owner[order]) != 0))
    place = np.empty(len(position), np.int64)
    place[order] = np.cumsum(new)
    found = np.sort(repeated_starts(fragments, LENGTH, place))
    first = np.flatnonzero(np.append(True, np.diff(found) != 1)) if len(found) else found
    runs = np.diff(np.append(first, len(found)))
    return pd.DataFrame({"doc": owner[found[first]], "at": position[found[first]] + runs})


def repeats_by_anchor(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated windows of all fragments of a partition in order of their anchors. About SORTED_BYTES are
    compared at once, or one anchor with more."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        while len(frame):
            anchor = frame["anchor"].to_numpy()
            size = np.cumsum(frame["data"].str.len().to_numpy())
            cut = int(np.searchsorted(size, SORTED_BYTES)) + 1
            if cut >= len(frame):
                break
            whole = int(np.searchsorted(anchor, anchor[cut]))
            if not whole and (frame["at"].to_numpy()[:cut] & 255 == 1).all():  # one window: the earliest answers for all
                yield repeats(frame.iloc[:cut])
                frame = pd.concat([frame.iloc[:1], frame.iloc[cut:]])
                continue
            whole = whole or int(np.searchsorted(anchor, anchor[0], side="right"))
            if whole == len(frame):  # the anchor may go on in the next frame
                break
            yield repeats(frame.iloc[:whole])
            frame = frame.iloc[whole:]
        rest = frame
    if rest is not None and len(rest):
        yield repeats(rest)


def repeats_by_suffix(documents: DataFrame, open_fragments: DataFrame) -> DataFrame:
    """The repeated windows (doc, at) among fragments (doc, at, anchor) that share their anchors."""
    crowded = open_fragments.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST_FRAGMENTS).select("anchor", F.lit(True).alias("crowded"))
    places = open_fragments.join(staged(crowded, "crowded-anchors"), "anchor", "left").select(
        "doc", "at", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))

    def table_of(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "doc", "at", "data"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SEGMENT):
            rows = []
            for doc, data, found in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()):
                own = text_id(data)
                for place in found:
                    at, start, n = place["at"], (place["at"] >> 8) & 0xFFFFFFFF, place["at"] & 255
                    if at >> 40 << 40 != own:
                        continue
                    if not place["crowded"]:
                        rows.append((place["anchor"], doc, at, data[start:start + n + LENGTH - 1]))
                    else:
                        for k in range(start, start + n):
                            window = data[k:k + LENGTH]
                            key = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)
                            rows.append((key, doc, own + (k << 8) + 1, window))
                    if len(rows) >= MOST_ROWS:  # the windows of a text take a hundred times its size
                        yield table_of(rows)
                        rows = []
            yield table_of(rows)

    texts = with_places(documents, places, "inner").mapInArrow(fetch, f"anchor long, {PLACE}, data binary")
    return texts.repartition("anchor").sortWithinPartitions("anchor", "doc", "at").mapInPandas(repeats_by_anchor, PLACE)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text) without the bytes that repeat earlier text.

    A byte is removed if a string of LENGTH bytes around it also starts earlier: in a document with a
    smaller doc_id, or earlier in its own. Strings are judged on the input. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept (the other bytes, joined). A null text is empty.
    Equal rows count as one document and lose the same bytes; texts that share a doc_id are ordered
    by a checksum, and documents without a doc_id come last. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    met = staged(compared(corpus_fragments(texts)), "repeated-anchors")
    by_suffix = repeats_by_suffix(texts, met.where("open").select("doc", "at", "anchor"))
    repeated = staged(met.where("not open").select("doc", "at").union(by_suffix), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SEGMENT):
            rows = []
            for doc, data, places in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["places"]):
                data, removed, spans = data or b"", 0, 0
                at = places.values.field("at").to_numpy() if places.is_valid else np.zeros(0, np.int64)
                at = at[at >> 40 << 40 == text_id(data)]
                kept = data
                if len(at):
                    start = (at >> 8) & 0xFFFFFFFF
                    change = np.zeros(len(data) + 1, np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + (at & 255) + LENGTH - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((None if doc == NO_ID else doc, len(data), removed, spans, kept))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (*[pa.int64()] * 4, pa.binary()))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_places(texts, repeated, "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a tables folder repeats earlier text, with a checksum of the rest."""
    return remove_repeats(table(spark, folder, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
