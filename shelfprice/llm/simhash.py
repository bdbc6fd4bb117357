"""Near-duplicate documents by SimHash fingerprints, sharded by equal bands of bits.

Fingerprints that differ in at most k bits agree wholly on one of k + 1 bands of their bits, and so
have the same distances to any vantage points over that band. These distances name the shard, once for
each band, and Spark groups the distinct fingerprints by shard. No tree is descended: a cut by distance over
all 64 bits would have to send most fingerprints to both of its sides, as most lie within 3 bits of the median.

Within a shard fingerprints are ordered by their distance, over all bits, to one more vantage
point. Two that differ in at most k bits cannot lie more than k apart in that order, so each
is compared only with those up to k rings further on, across ring boundaries, and all pairs
within reach are found. Of a shard's links only as many are kept as connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import identified_documents, map_texts, releasing, sifted, staged, table, text_slices
from shelfprice.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
# Any well-spread bit patterns will do.
VANTAGE_POINTS = [0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89,
                  0x452821E638D01377, 0x3E5466CF34E90C6C, 0x40AC29B7C97C50DD, 0x3F84D5B5B5470917]
MOST_IN_SHARD = 20_000  # fingerprints compared in one task; larger shards are split into pairs of blocks


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(len(words) - shingle_words, 0) + 1
    starts = np.append(0, ends)[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp, the fingerprint as a signed long, of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            found = np.array([fingerprint(text, shingle_words) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    ids = documents.select("doc_id", "text")
    return map_texts(ids, compute, ids.select("doc_id").schema.add("fp", "long"))


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, which names a smaller or equal row for each row, after linking rows a and b pairwise."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def linked_within(shard: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row of its component, linking rows of the same shard that differ in
    at most `max_bits`. Rows are sorted by shard and ring."""
    ring = np.bitwise_count(fps ^ np.uint64(VANTAGE_POINTS[0])).astype(np.int64)
    root, row, step = np.arange(len(fps)), np.arange(len(fps)), 0
    while len(row):
        step += 1
        row = row[row + step < len(fps)]
        other = row + step
        row = row[(shard[other] == shard[row]) & (ring[other] - ring[row] <= max_bits)]
        other = row + step
        close = np.bitwise_count(fps[row] ^ fps[other]) <= max_bits
        root = joined(root, row[close], other[close])
    return root


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect all fingerprints of `distinct` (fp) that differ in at most `max_bits` bits."""
    width = 64 // (max_bits + 1)
    shards = []
    for band in range(max_bits + 1):
        mask = ((1 << width) - 1) << (band * width)
        mask -= (mask >> 63) << 64  # as a signed long
        rings = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(v - ((v >> 63) << 64))).bitwiseAND(F.lit(mask))) for v in VANTAGE_POINTS]
        shards.append(F.xxhash64(F.lit(band), *rings))
    members = distinct.select("fp", F.explode(F.array(*shards)).alias("shard"))
    large = (members.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > MOST_IN_SHARD)
             .withColumn("blocks", F.ceil(F.col("n") / MOST_IN_SHARD)))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        members.join(staged(large, "large-shards"), "shard", "left")
        .withColumn("block", F.pmod(F.xxhash64("fp"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
        .withColumn("shard", F.when(blocks == 1, F.col("shard")).otherwise(
            F.xxhash64("shard", F.least("block", "other"), F.greatest("block", "other"))))
        .withColumn("ring", F.bit_count(F.col("fp").bitwiseXOR(F.lit(VANTAGE_POINTS[0]))))
        .select("shard", "ring", "fp")
    )

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(shard: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
            root = linked_within(shard, fps.view(np.uint64), max_bits)
            linked = root != np.arange(len(fps))
            return pd.DataFrame({"u": fps[linked], "v": fps[root[linked]]})

        shard, fps = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for frame in frames:  # a shard may go on in the next frame
            shard, fps = np.append(shard, frame["shard"]), np.append(fps, frame["fp"])
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if whole:
                yield links(shard[:whole], fps[:whole])
                shard, fps = shard[whole:], fps[whole:]
        yield links(shard, fps)

    return placed.repartition("shard").sortWithinPartitions("shard", "ring").select("shard", "fp").mapInPandas(releasing(link), "u long, v long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document of `documents` (doc_id, text); ids are of any type with an order.

    Returns doc_id, fp and component_id: the smallest doc_id that can be reached over links between
    fingerprints that differ in at most `max_bits` bits. Null and empty texts have the fingerprint 0
    and are linked like any other; repeated rows share a group; a group of documents without an id
    has a null component_id; other columns are ignored.
    """
    prints = staged(fingerprints(documents, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = staged(rooted, "rooted-fingerprints")
    smallest = staged(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprint-groups")
    groups = staged(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_first(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`documents` with one document of each near-duplicate group: that with the smallest doc_id.

    Of repeated rows one stays, and a document without doc_id only if no other of its group has one. All
    columns stay as they are, whatever their names.
    """
    rows = identified_documents(documents)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, max_bits)
    members = staged(groups.select(F.col("doc_id").alias("row"), (F.col("doc_id") == F.col("component_id")).alias("first")), "group-members")
    others = members.where("not first").select("row")
    repeated = members.where("first").groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row")
    doubtful, single = sifted(rows, others.union(repeated), "row")  # only texts that may go are shuffled
    first = doubtful.dropDuplicates(["row"]).join(others.hint("merge"), "row", "left_anti")
    return single.unionByName(first).select("document.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a tables folder."""
    return near_duplicate_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
