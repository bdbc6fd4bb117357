"""Jaccard similarity join of documents on their word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes. Cut into fragments, it cuts every
document's set of n-grams into segments. This serves twice:

* Candidates: two sets that are similar enough differ in at most d n-grams, so of d + 1 fragments
  at least one holds equal segments. Segments are hashed and meet by hash over the whole corpus.
* Counts: documents that candidates connect meet in blocks. The overlaps of all pairs of a block are
  counted fragment by fragment and summed per pair, so only one fragment is in memory at a time.

Equal sets are one member of the join, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import sifted, staged, table, text_slices
from shelfprice.llm.components import connected_components

SHINGLE_WORDS = 3
PERCENT = 90  # of the union of two sets must be in both
BLOCK = 1_000  # sets compared in one task; larger clusters are split into pairs of blocks
FRAGMENT = 1_000  # n-grams of the longest set of a cluster in one of the counted fragments


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, different for different `values`."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted hashes, joined, and the text that each belongs to.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words is one n-gram.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = lists.flatten().dictionary_encode()
    of_word = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in found.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(found.dictionary))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    filled = pc.not_equal(found.dictionary, "").to_numpy(zero_copy_only=False)[found.indices.to_numpy()]
    word, text = of_word[found.indices.to_numpy()][filled], text[filled]
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    grams, owners = [], []
    for n in range(1, words + 1):  # texts of exactly n words, and in the end all longer ones
        if n < words:
            start = first[n_words == n]
        else:
            start = np.flatnonzero(text[words - 1:] == text[:len(text) - words + 1]) if len(text) >= words else first[:0]
        gram = np.full(len(start), n, np.uint64)
        for k in range(n):
            gram = mixed(gram + word[start + k])
        grams.append(gram)
        owners.append(text[start])
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    new = np.append(True, (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1]))[:len(gram)]
    return gram[new], owner[new]


def set_ids(gram: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set of n-grams; equal sets have equal numbers."""
    ends = np.cumsum(sizes)
    return np.array([xxhash.xxh3_64_intdigest(gram[end - n:end]) for n, end in zip(sizes, ends)], np.uint64).view(np.int64)


def size_classes(percent: int) -> np.ndarray:
    """Where the size classes start: sets of similar documents are in the same class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 100 // percent))
    return np.array(starts)


def segment_keys(gram: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar but unequal sets share at least one, and the owner of each key.

    Each set has the segments of its own size class and, for larger partners, of the next one. With two
    fragments more than the possible differences, two equal segments exist; so a set's empty segments only
    need keys if there are at least two of them.
    """
    starts = size_classes(percent)
    keys, owners = [], []
    for step in (0, 1):
        size_class = np.searchsorted(starts, sizes, "right") - 1 + step
        most = 2 * (starts[np.minimum(size_class + 1, len(starts) - 1)] - 1) * (100 - percent) // (100 + percent)
        fragments = np.where(most > 0, most + 2, 0)  # without room for a difference, only equal sets are similar
        used = fragments[owner] > 0
        g, o = gram[used], owner[used]
        if not len(g):
            continue
        fragment = ((g >> np.uint64(32)) * fragments[o].astype(np.uint64)) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, (o[1:] != o[:-1]) | (fragment[1:] != fragment[:-1])))
        segment, o, fragment = np.add.reduceat(g, start), o[start], fragment[start]
        empty = fragments - np.bincount(o, minlength=len(sizes))
        for sparse in np.flatnonzero((fragments > 0) & (empty >= 2)):
            gone = np.setdiff1d(np.arange(fragments[sparse], dtype=np.uint64), fragment[o == sparse])
            segment, fragment = np.append(segment, np.zeros(len(gone), np.uint64)), np.append(fragment, gone)
            o = np.append(o, np.full(len(gone), sparse))
        place = (size_class[o].astype(np.uint64) << np.uint64(44)) + fragment
        keys.append(mixed(mixed(place) + segment))
        owners.append(o)
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (gram[:0], owner[:0])


def overlaps(gram: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many of the n-grams of one fragment each pair of sets shares; `row` is the set of each n-gram."""
    counts = np.zeros((rows, rows))
    _, column, often = np.unique(gram, return_inverse=True, return_counts=True)
    shared = often > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        held = np.zeros((rows, 2048), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        counts += held @ held.T
    return counts


def similar_within(fragments: Iterator[pa.RecordBatch], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked sets of a block, for each the first set that it reaches, and its number of linked documents.

    `fragments` has the rows (id, part, n, copies, grams) of one fragment after the other.
    """
    place: dict[int, int] = {}
    known, both = [], np.zeros((0, 0))
    for batch in fragments:
        ids = batch["id"].to_pylist()
        row = np.array([place.setdefault(i, len(place)) for i in ids])
        known.append(np.stack([row, *(batch[c].to_numpy() for c in ("part", "n", "copies"))]))
        grams = batch["grams"].to_pylist()
        more = len(place) - len(both)
        both = np.pad(both, (0, more)) if more else both
        both += overlaps(np.frombuffer(b"".join(grams), "<u8"), np.repeat(row, [len(g) // 8 for g in grams]), len(place))
    rows = np.concatenate(known, axis=1)
    part, n, copies = rows[1:, np.unique(rows[0], return_index=True)[1]]
    linked = 100 * both >= percent * (n[:, None] + n - both)
    if part.min() != part.max():  # sets of the same part meet in a block of their own
        linked &= part[:, None] != part
    np.fill_diagonal(linked, False)
    links, root = linked @ copies, np.arange(len(n))
    while True:  # spread the first row over the links
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        if (least == root).all():
            break
        root = least
    ids = np.fromiter(place, np.int64, len(place))
    return ids[links > 0], ids[root][links > 0], links[links > 0]


def whole_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block and fragment of a sorted partition, whatever the batches they came in."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        block, fragment = rows["block"].to_numpy(), rows["fragment"].to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(fragment) != 0)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Join `documents` (doc_id, text) with themselves on the similarity of their n-gram sets.

    Two documents are linked if at least `percent` of the n-grams that either has are in both. Returns, per
    row of `documents`, doc_id, n_shingles, n_links (rows it is linked with) and component_id (the smallest
    doc_id that can be reached over links, itself included). Documents without words and null texts have
    no n-grams and no links; repeated rows are linked with each other; other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            gram, owner = shingle_sets(batch["text"], words)
            sizes = np.bincount(owner, minlength=len(batch))
            keys, of = segment_keys(gram, owner, sizes, percent)
            order = np.argsort(of, kind="stable")
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(batch)))), pa.int32()),
                                             pa.array(keys[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(sizes), pa.array(set_ids(gram, sizes), mask=sizes == 0), lists],
                ["doc_id", "row", "n", "id", "keys"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.coalesce("doc_id", F.xxhash64("text")))
    described = staged(texts.mapInArrow(describe, "doc_id long, row long, n long, id long, keys array<long>"), "ngram-sets")
    sets = staged(described.where("id is not null").groupBy("id").agg(
        F.first("n").alias("n"), F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.min("row").alias("row")), "distinct-sets")

    # Sets that share a key form clusters. Both sides of this join grow with the corpus.
    keyed = described.select("id", F.explode("keys").alias("key"))
    least = keyed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most").select("key", "least")
    candidates = keyed.join(staged(least, "shared-keys").hint("merge"), "key").where("id <> least").select(F.col("id").alias("u"), F.col("least").alias("v"))
    clusters = connected_components(candidates).withColumnsRenamed({"node": "id", "root": "cluster"})

    members = staged(sets.join(clusters, "id"), "cluster-members")
    shape = staged(members.groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.max("n") / FRAGMENT).alias("fragments")), "clusters")
    placed = staged(members.join(shape, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "blocks")), "cluster-members")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            gram, owner = shingle_sets(batch["text"], words)
            own = set_ids(gram, np.bincount(owner, minlength=len(batch))) == batch["id"].to_numpy()
            gram, owner = gram[own[owner]], owner[own[owner]]  # another text may have the same doc_id
            fragment = ((gram >> np.uint64(32)) * batch["fragments"].to_numpy()[owner].astype(np.uint64)) >> np.uint64(32)
            start = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1])))[:len(gram)]
            rows = batch.drop_columns(["text", "fragments"]).take(pa.array(owner[start]))
            grams = pa.Array.from_buffers(pa.binary(), len(start), [
                None, pa.py_buffer((8 * np.append(start, len(gram))).astype(np.int32)), pa.py_buffer(gram)])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(fragment[start].astype(np.int64)), grams], [*rows.schema.names, "fragment", "grams"])

    clustered, _ = sifted(texts.drop("doc_id"), placed, "row")
    segments = (
        clustered.join(placed.hint("merge"), "row")
        .select("cluster", "blocks", "part", "id", placed["n"], "copies", "fragments", "text")
        .mapInArrow(cut, "cluster long, blocks long, part long, id long, n long, copies long, fragment long, grams binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("block", F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, fragments in groupby(whole_fragments(batches), lambda rows: rows["block"][0].as_py()):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in similar_within(fragments, percent)], ["id", "root", "links"])

    similar = staged(segments.repartition("block").sortWithinPartitions("block", "fragment")
                     .select("block", "fragment", "part", "id", "n", "copies", "grams").mapInArrow(link, "id long, root long, links long"), "similar-sets")
    roots = connected_components(similar.select(F.col("id").alias("u"), F.col("root").alias("v"))).withColumnRenamed("node", "id")
    others = similar.groupBy("id").agg(F.sum("links").alias("links"))
    rooted = staged(sets.join(roots, "id", "left").join(others, "id", "left").select(
        "id", "first", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "rooted-sets")
    smallest = staged(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "set-groups")
    groups = staged(rooted.join(smallest, "root").select("id", "n_links", "component_id"), "set-groups")
    return described.join(groups, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every document of a tables folder."""
    return similar_documents(table(spark, folder, "documents"))
