"""Removal of passages that were seen before, by runs of consecutive sentences.

A run has at least two sentences and RUN_WORDS words, so that short phrases do not match by
chance. Runs are hashed and meet by hash over the whole corpus, and the sentences under any
run but the first of its kind are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import staged, table

RUN_WORDS = 20
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*\s*|[.!?\n]+\s*")


def spans(text: str | None, words: int) -> list[tuple[int, int]]:
    """(hash, run) of the shortest run that starts and the shortest that ends at each sentence, ignoring
    case and spacing. A run from sentence i up to, but without, j is the number i * 2**32 + j."""
    plain = [s.lower().split() for s in SENTENCE.findall(text or "")]
    upto = [0, *accumulate(map(len, plain))]
    runs = {(i, max(i + 2, bisect_left(upto, upto[i] + words))) for i in range(len(plain))}
    runs |= {(min(j - 2, bisect_right(upto, upto[j] - words) - 1), j) for j in range(2, len(upto))}
    joined = [" ".join(s) for s in plain]
    return [(xxhash.xxh3_64_intdigest("\n".join(joined[i:j])) - (1 << 63), (i << 32) + j)
            for i, j in runs if i >= 0 and j <= len(plain)]


def remove_repeated_sentences(documents: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """`documents` (doc_id, text) without sentences inside a run of at least `words` words that occurred
    earlier, in a document with a smaller doc_id or earlier in the same one.

    Returns doc_id, n_sentences, n_removed and text. Null texts are empty, texts of one sentence or fewer
    words stay whole, equal rows count as one document, and other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("copy"), "text")

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(span, doc, copy, run) for doc, copy, text in frame.itertuples(index=False) for span, run in spans(text, words)]
            yield pd.DataFrame(rows, columns=["span", "doc", "copy", "run"])

    found = staged(texts.mapInPandas(emit, "span long, doc long, copy long, run long"), "sentence-spans")
    place = F.struct("doc", "copy", "run")
    first = staged(found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("span", "first"), "first-spans")
    repeated = found.join(first, "span").where(place != F.col("first")).groupBy("doc", "copy").agg(F.collect_set("run").alias("runs"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, runs in zip(frame["doc"], frame["text"], frame["runs"]):
                sentences = SENTENCE.findall(text or "")
                gone = {i for run in (runs if runs is not None else ()) for i in range(int(run) >> 32, int(run) & 0xFFFFFFFF)}
                rows.append((doc, len(sentences), len(gone), "".join(s for i, s in enumerate(sentences) if i not in gone)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_sentences", "n_removed", "text"])

    kept = texts.join(repeated, ["doc", "copy"], "left").mapInPandas(cut, "doc_id long, n_sentences long, n_removed long, text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def repeated_sentence_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a tables folder without the passages that occurred earlier."""
    return remove_repeated_sentences(table(spark, folder, "documents"))
