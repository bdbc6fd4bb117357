"""Search for benchmark text in training documents through a positional inverted index.

`build_index` stores the postings of every word of every document. The index is split by
document: each stored row covers a run of whole documents and can be searched by itself,
so building and searching need no shuffle and a common word is no hot key.

`search` looks up every window of consecutive benchmark words. It starts from the word of
the window that is rarest in the index row, moves its positions back to where the window
would begin, and intersects them with the postings of the other words, next rarest first.
What is left are exact phrase matches. Windows without one are tried again for proximity:
all of their words near the rarest word, in any order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import identified_documents, map_texts, releasing, sifted, staged, table, text_slices
from shelfprice.llm.tokens import Memory

WINDOW = 10
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of words stay, ASCII capitals become small, all other bytes become spaces.
WORD_BYTES = bytes(b if WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())

ROW = [*((name, pa.list_(pa.int64())) for name in ("first", "n_words")), *((name, pa.binary()) for name in ("terms", "n_postings", "positions"))]
INDEX = "first array<long>, n_words array<long>, terms binary, n_postings binary, positions binary"
MATCHES = "block string, doc int, spans array<struct<first:long,end:long>>, items array<long>, near_items array<long>"


def words(text: str) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def build_index(documents: DataFrame, block_bytes: int = 1_500_000) -> DataFrame:
    """The postings of all documents, in rows of about `block_bytes` bytes of text.

    Documents of a row share one line of word positions, with a gap after each document.
    `terms` holds the 64-bit hashes of the row's words in order, `n_postings` how often each
    occurs, and `positions` their positions, term by term.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memory(xxhash.xxh3_64_intdigest, 250_000)
        for part in text_slices(batches, "text", block_bytes):
            texts = [words(text or "") for text in part["text"].to_pylist()]
            n = [len(x) for x in texts]
            first = [0, *accumulate(k + 1 for k in n)][:-1]
            terms = np.concatenate([np.fromiter(map(hashes.__getitem__, x), np.uint64, len(x)) for x in texts])
            position = np.arange(len(terms)) + np.repeat(np.arange(len(n)), n)
            order = np.argsort(terms, kind="stable")
            distinct, counts = np.unique(terms[order], return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "doc_id": part["doc_id"].to_pylist(), "first": first, "n_words": n,
                "terms": distinct.tobytes(), "n_postings": counts.astype("<u4").tobytes(),
                "positions": position[order].astype("<u4").tobytes(),
            }], pa.schema([("doc_id", pa.list_(part["doc_id"].type)), *ROW]))

    ids = documents.select("doc_id", "text")
    row = f"doc_id array<{ids.schema['doc_id'].dataType.simpleString()}>, {INDEX}"
    blocks = map_texts(ids, build, row).withColumn("block", F.expr("uuid()"))
    return staged(blocks, "word-postings")


def windows(items: list[tuple[int, str]], size: int) -> dict[int, tuple[np.ndarray, list[list[int]]]]:
    """The distinct windows of the items by length: their word hashes, and the items each occurs in.
    An item of fewer than `size` words is one window; an item without words has none."""
    owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
    for item, text in items:
        terms = [xxhash.xxh3_64_intdigest(w) for w in words(text or "")]
        for at in range(max(len(terms) - size, 0) + 1 if terms else 0):
            owners[tuple(terms[at:at + size])].add(item)
    by_length = defaultdict(list)
    for window in owners:
        by_length[len(window)].append(window)
    return {n: (np.array(found, np.uint64), [sorted(owners[w]) for w in found]) for n, found in by_length.items()}


def find(window: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
         slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Matches of equally long windows in one index row: (window, first position) of each exact
    match, then (window, position of its rarest word) of each proximity match."""
    none = np.zeros(0, np.int64)
    slot = np.minimum(np.searchsorted(terms, window), max(len(terms) - 1, 0))
    present = np.flatnonzero((terms[slot] == window).all(axis=1)) if len(terms) else none
    if not len(present):
        return none, none, none, none
    slot = slot[present]
    begin = np.cumsum(counts) - counts
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) + positions
    rarity = np.argsort(counts[slot], axis=1, kind="stable")
    rows = np.arange(len(slot))
    rarest = slot[rows, rarity[:, 0]]
    n = counts[rarest]
    owner = np.repeat(rows, n)
    at = positions[np.arange(n.sum()) + np.repeat(begin[rarest] - (np.cumsum(n) - n), n)]

    def up_to(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(postings, (term << 32) + position, side="right")

    row, start = owner, at - rarity[owner, 0]
    row, start = row[start >= 0], start[start >= 0]
    near_row, near = owner, at
    for k in range(1, window.shape[1]):
        offset = rarity[row, k]
        term, position = slot[row, offset], start + offset
        found = up_to(term, position)
        hit = postings[np.maximum(found - 1, 0)] == (term << 32) + position
        row, start = row[hit], start[hit]
        term = slot[near_row, rarity[near_row, k]]
        hit = up_to(term, near + slop) > up_to(term, np.maximum(near - slop, 0) - 1)
        near_row, near = near_row[hit], near[hit]
    return present[row], start, present[near_row], near


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of the spans, in order."""
    union: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if union and first <= union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((first, end))
    return union


def search(index: DataFrame, items: list[tuple[int, str]], size: int = WINDOW, slop: int = 15) -> DataFrame:
    """Where windows of `items` occur: one row per document with a match, with the matched word
    spans, the items with exact matches and the items with proximity matches only."""
    queries = windows(items, size)

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for entry in frame.itertuples(index=False):
                terms, counts, positions = (
                    np.frombuffer(x, kind) for x, kind in
                    ((entry.terms, np.uint64), (entry.n_postings, "<u4"), (entry.positions, "<u4")))
                first = np.asarray(entry.first)
                spans, exact, near = defaultdict(list), defaultdict(set), defaultdict(set)
                for length, (window, owners) in queries.items():
                    found = find(window, terms, counts.astype(np.int64), positions.astype(np.int64), slop)
                    for row, at in zip(*(x.tolist() for x in found[:2])):
                        doc = int(np.searchsorted(first, at, side="right")) - 1
                        spans[doc].append((at, at + length))
                        exact[doc].update(owners[row])
                    for row, doc in {*zip(found[2].tolist(), (np.searchsorted(first, found[3], side="right") - 1).tolist())}:
                        near[doc].update(owners[row])
                yield pd.DataFrame(
                    [(entry.block, doc, merged(spans[doc]), sorted(exact[doc]), sorted(near[doc] - exact[doc]))
                     for doc in sorted({*spans, *near})],
                    columns=["block", "doc", "spans", "items", "near_items"])

    return index.select("block", "first", "terms", "n_postings", "positions").mapInPandas(releasing(match), MATCHES)


def item_blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about `most_chars` characters, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= most_chars:
            yield block
            block, size = [], 0
    yield block


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, slop: int = 15,
                  block_chars: int = 20_000_000) -> DataFrame:
    """How much of each document occurs in the benchmark.

    `documents` has doc_id, of any type, and text, `benchmark` item_id and text; other columns are ignored.
    Returns one row per row of `documents`: doc_id, n_words, n_hit (words inside an exact match
    of `size` consecutive item words), items and near_items (sorted ids of items with exact
    matches, and with proximity matches only). A null or empty text has no words and no match;
    repeated documents are reported as often as they occur; an empty benchmark matches nothing.
    The benchmark is searched in blocks of `block_chars` characters, whatever its size.
    """
    index = build_index(documents)
    found = reduce(DataFrame.union, (search(index, block, size, slop) for block in item_blocks(benchmark, block_chars)))
    matches = found.groupBy("block", "doc").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    hit = F.expr("""aggregate(spans, struct(0L as n, -1L as reached), (a, s) -> struct(
        a.n + greatest(0L, s.end - greatest(s.first, a.reached)) as n, greatest(a.reached, s.end) as reached), a -> a.n)""")
    every = index.select("block", F.posexplode(F.arrays_zip("doc_id", "n_words")).alias("doc", "of"))
    no_items = F.array().cast("array<long>")
    return every.join(matches, ["block", "doc"], "left").select(
        "of.doc_id", "of.n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
        F.array_except(F.coalesce("near_items", no_items), F.coalesce("items", no_items)).alias("near_items"),
    )


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold an exact match of benchmark text. Each row is judged by its own
    text; all columns stay as they are, whatever their names."""
    rows = identified_documents(documents)
    found = contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark)
    gone = staged(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "removed-documents")
    doubtful, clean = sifted(rows, gone, "row")  # only texts that may go are shuffled
    return clean.unionByName(doubtful.join(gone.hint("merge"), "row", "left_anti")).select("document.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark leakage of every document, with the items found as one checksum."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
