"""The similarity join against a comparison of all pairs. The texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfprice.llm import ngram_join

WORDS = "the of and river stone window lantern market signal harbour meadow copper winter garden engine".split()


def shingles(text, n=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "One", "one", "one two", "One\x0btwo ", "one two", "ÉA b c", "éa b c", "Éa B c"]
    for size in (9, 12, 20, 60, 200, 2500):
        base = [rng.choice(WORDS) + str(rng.randrange(500)) for _ in range(size)]
        texts += [edited(base, k, rng) for k in (0, 0, 0, 1, 1, 1, 2, 3, size // 60, size // 40, size // 25) for _ in range(2)]
        texts += [" ".join(base[1:]), " ".join(base + base[:4]), "  ".join(base).upper()]
    return [(i, text, "other") for i, text in enumerate(texts)]


def brute_force(rows):
    sets = [shingles(text) for _, text, _ in rows]
    links, group = [0] * len(rows), [doc for doc, _, _ in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(len(rows))
             if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for a, _ in pairs:
        links[a] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = min(group[a], group[b])
    return sorted((doc, len(s), n, g) for (doc, _, _), s, n, g in zip(rows, sets, links, group))


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 5])
def test_links_and_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "FRAGMENT", 100)
    rows = corpus()
    rows += rows[-3:]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, cluster string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_missing_ids_and_shared_ids_keep_their_own_texts(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text + " end"), (7, text + " other"), (7, "something else entirely here"), (None, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["n_shingles"], r["n_links"], r["component_id"] or 0) for r in got) == [
        (0, 0, 0), (2, 0, 7), (98, 2, 7), (99, 2, 7), (99, 2, 7)]


def test_empty_table_gives_empty_result(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_key():
    rng = random.Random(1)
    for size in [10, 11, 19, 40, 333, 5000]:
        for _ in range(40):
            base = [str(rng.random()) for _ in range(size)]
            gram, owner = ngram_join.shingle_sets(pa.array([" ".join(base), edited(base, max(size // 70, 1), rng)]))
            sizes = np.bincount(owner)
            both = len(np.intersect1d(gram[owner == 0], gram[owner == 1]))
            keys, of = ngram_join.segment_keys(gram, owner, sizes, 90)
            if 100 * both >= 90 * (sizes.sum() - both) and both < sizes.max():
                assert len(np.intersect1d(keys[of == 0], keys[of == 1]))
