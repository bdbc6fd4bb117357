"""The text operators against plain Python on small tables. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfprice.llm import (
    common, decontamination, language, packing, personal_data, quality, simhash, substrings, warc)
from shelfprice.llm.suffixes import Fragments, suffix_array
from shelfprice.settings import scratch_root

WORDS = "the of and river stone window lantern market signal harbour meadow copper winter garden engine".split()


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    base = [sentence(i) for i in range(12)]
    texts = base + [base[0], base[1] + " end", None, "", "\n\t ", "ß" * 300, base[2][:150] + base[3], "x" * 5000]
    rows = [(i, text, "en" if i % 3 else None, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, block string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_bytes_match_a_scan_of_all_windows(spark, documents):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # groups go on over batches
    try:
        got = by_id(substrings.remove_repeats(documents))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen = set()
    for doc, text in sorted({(r["doc_id"], r["text"] or "") for r in documents.collect()}):
        data = text.encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert (bytes(got[doc]["kept"]), got[doc]["n_removed"]) == (kept, len(gone)), doc


def test_crowded_anchors_are_compared_window_by_window(spark, documents, monkeypatch):
    expected = {k: bytes(r["kept"]) for k, r in by_id(substrings.remove_repeats(documents)).items()}
    monkeypatch.setattr(substrings, "MOST_FRAGMENTS", 1)
    assert {k: bytes(r["kept"]) for k, r in by_id(substrings.remove_repeats(documents)).items()} == expected


def test_an_anchor_above_the_limit_is_compared_without_those_after_it(monkeypatch):
    # Made-up fragments of two windows: 40 of the first anchor, 2 of each other one, in frames of 7.
    compared = []
    monkeypatch.setattr(substrings, "SORTED_BYTES", 1000)
    monkeypatch.setattr(substrings, "Fragments", lambda strings: compared.append(len(strings)) or Fragments(strings))
    anchors = [0] * 40 + [i // 2 for i in range(2, 202)]
    rows = pd.DataFrame({"anchor": anchors, "doc": range(240), "at": 2, "data": [f"{a + 1:0100d}{i % 2}".encode() for i, a in enumerate(anchors)]})
    found = pd.concat(substrings.repeats_by_anchor(rows[i:i + 7] for i in range(0, 240, 7)))
    assert max(compared) == 40
    assert sorted(found["doc"]) == [*range(1, 40), *range(41, 240, 2)]


def test_suffix_array_orders_all_suffixes():
    for seed in range(50):
        rng = random.Random(seed)
        f = Fragments([bytes(rng.choices(b"ab\x00", k=rng.randint(0, 30))) for _ in range(5)])
        suffix = lambda i: f.text[i:f.ends[np.searchsorted(f.ends, i)] + 1].tolist()
        found = [suffix(i) for i in suffix_array(f)]
        assert found == sorted(found) and len(found) == len(f.text)


def test_near_duplicates_share_the_smallest_id(spark, documents):
    rows = simhash.near_duplicate_groups(documents).collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    prints = {doc: simhash.fingerprint(text) for doc, text in texts.items()}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_benchmark_phrases_and_near_matches_are_found(spark, documents):
    words = sentence(4).split()
    items = spark.createDataFrame(
        [(1, " ".join(words[5:20]).upper()), (2, "nothing alike"), (3, None), (4, "ß" * 300), (5, " ".join(reversed(words[30:39])))],
        "item_id long, text string")
    got = by_id(decontamination.contamination(documents, items))
    assert (got[4]["n_hit"], got[4]["items"]) == (15, [1])
    assert 5 in got[4]["near_items"]
    assert got[17]["items"] == [4] and got[12]["n_words"] == 60 and got[14]["n_words"] == 0
    assert decontamination.contamination(documents, items).count() == documents.count()
    assert 4 not in by_id(decontamination.keep_clean(documents, items))


def test_redaction_passes_large_batches_on_in_slices():
    texts = [f"{'word ' * 200_000}a{i}@example.org" for i in range(8)]  # made up for the test
    batch = pa.record_batch({"doc_id": list(range(8)), "text": texts, "n": [None, *range(7)]})
    parts = list(personal_data.masked(iter([batch]), frozenset()))
    assert max(part.nbytes for part in parts) < 2 * personal_data.SLICE_BYTES < batch.nbytes
    whole = pa.Table.from_batches(parts)
    assert whole["text"].to_pylist() == ["word " * 200_000 + "<email>"] * 8
    assert whole.drop(["text"]).to_pydict() == {"doc_id": list(range(8)), "n": [None, *range(7)]}


def memory_kept_by(work):
    """MB that this process holds more after `work`, which gets a function that leaves a gap of 96 MB in the C heap."""
    def leave_gap():
        blocks = [np.ones(12_000) for _ in range(1000)]
        last.append(blocks[-1])  # behind the gap, so that the heap cannot shrink by itself

    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    last, before = [], resident()
    work(leave_gap)
    return resident() - before


def test_memory_of_a_finished_batch_is_given_back():
    def work(leave_gap):
        for _ in common.text_slices(iter([pa.record_batch({"text": ["a"]})]), "text", 100):
            leave_gap()

    assert memory_kept_by(work) < 30


def test_memory_of_a_finished_task_is_given_back():
    def work(leave_gap):
        def task(batches):
            yield from batches
            leave_gap()

        assert list(common.releasing(task)(iter("ab"))) == ["a", "b"]

    assert memory_kept_by(work) < 30


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@host.example.org, call +1 (555) 010-7788, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256 é"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "1" * 6000 + "@", "z")], "doc_id long, text string, spans string")
    got = by_id(personal_data.find_personal_data(docs))
    assert [got[1][f"n_{kind}"] for kind in personal_data.KINDS] == [1, 1, 1, 1]
    assert got[1]["spans"].split(",")[0] == "email:5:25"
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    hidden = by_id(personal_data.redact(docs))
    assert hidden[1]["text"] == "Mail <email>, call <phone>, card <card>, host <ip> not 10.0.0.256 é"
    assert hidden[2]["text"] is None and hidden[3]["text"] == "1" * 6000 + "@"


def test_languages_are_told_apart(spark):
    tongues = {"aa": "lorem ipsum dolor sit amet", "bb": "kwik zwart hyxo vuqo jazz"}
    rows = [(i, " ".join(random.Random(i).choices(tongues[lang].split(), k=20)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = by_id(language.identify(docs, language.fit(docs.where("doc_id < 80 or doc_id >= 900"))))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_quality_counts_and_safe_cutoffs(spark, documents):
    got = by_id(quality.measured(documents))
    for doc, text in {(r["doc_id"], r["text"] or "") for r in documents.collect()}:
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (got[doc]["n_words"], got[doc]["n_repeat_words"], got[doc]["word_chars"]) == (len(words), len(inside), sum(map(len, words)))
    # 3,000 good documents without signs and one with: a cutoff below its share of signs is still safe.
    counts = spark.range(3000).selectExpr(
        "id as doc_id", "'en' as lang", "100L as n_words", "500L as word_chars", "if(id = 0, 400L, 0L) as n_symbols",
        "0L as n_exclamations", "0L as n_dup_lines", "0L as n_repeat_words")
    labels = spark.range(3000).selectExpr("id as doc_id", "1 as quality")
    assert quality.safe_cutoffs(counts, labels)["en"]["signs"] == min(quality.CUTOFFS)
    assert quality.safe_cutoffs(counts, labels.limit(50)) == {}
    assert quality.keep_good(documents, labels.limit(0)).columns == documents.columns


def test_languages_with_few_labels_have_cutoffs(spark):
    # Good documents without signs, and one bad document of each language that is half signs.
    langs = [lang for lang, n in {"en": 3000, "fr": 500, "es": 300, "it": 1}.items() for _ in range(n)]
    rows = [(i, lang, 0) for i, lang in enumerate(langs)] + [(9000 + i, lang, 250) for i, lang in enumerate(["en", "fr", "es", "it", None])]
    counts = spark.createDataFrame(rows, "doc_id long, lang string, n_symbols long").selectExpr(
        "*", "100L as n_words", "500L as word_chars", "0L as n_exclamations", "0L as n_dup_lines", "0L as n_repeat_words")
    cutoffs = quality.safe_cutoffs(counts, spark.range(len(langs)).selectExpr("id as doc_id", "1 as quality"))
    assert set(cutoffs) == {"en", "fr", None}
    assert {r["doc_id"] for r in counts.where(quality.rejected(cutoffs)).collect()} == set(range(9000, 9005))


def test_texts_without_words_are_rejected_under_cutoffs_of_several_languages(spark):
    docs = spark.createDataFrame([(1, "", "en"), (2, None, "fr"), (3, " ".join(map(str, range(60))), "fr")], "doc_id long, text string, lang string")
    cutoffs = {lang: dict.fromkeys(quality.RULES, 0.01) for lang in ("en", "fr", None)}
    assert [r["doc_id"] for r in quality.measured(docs).where(~quality.rejected(cutoffs)).collect()] == [3]


def test_packing_places_every_piece_once(spark, documents):
    rows = packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=128).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert {r["doc_id"] for r in rows} == set(range(20))


def test_archives_return_every_page(spark, tmp_path):
    same = "<p>" + "a" * 2000
    pages = [(1, "http://a.example/ x", same), (2, None, None), (3, "http://b.example", same), (3, "http://b.example", same), (4, "u", "é\r\n\r\nWARC/1.1")]
    manifest = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive", file_bytes=300)
    rows = warc.read_archive(manifest).collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in rows) == Counter(
        [(1, "revisit", 3), (2, "response", None), (3, "response", None), (3, "revisit", 3), (4, "response", None)])
    assert {r["payload"] for r in rows} == {None, "", same, pages[-1][2]}


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        substrings.remove_repeats(docs), simhash.near_duplicate_groups(docs), decontamination.contamination(docs, items),
        personal_data.find_personal_data(docs), language.identify(docs, language.fit(docs)), quality.judge(docs, labels),
        packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        warc.read_archive(warc.write_archive(pages, f"{tmp_path}/none")),
    ):
        assert result.count() == 0


def test_shared_cutoffs_spare_a_language_that_is_unlike_the_others(spark):
    # French is labelled, Thai has one label; every Thai document has many signs.
    rows = [(i, "fr", 0) for i in range(900)] + [(1000 + i, "th", 100) for i in range(101)] + [(2000, "fr", 250)]
    counts = spark.createDataFrame(rows, "doc_id long, lang string, n_symbols long").selectExpr(
        "*", "100L as n_words", "500L as word_chars", "0L as n_exclamations", "0L as n_dup_lines", "0L as n_repeat_words")
    cutoffs = quality.safe_cutoffs(counts, spark.range(900).selectExpr("id as doc_id", "1 as quality").union(spark.sql("select 1000L, 1")))
    assert {r["doc_id"] for r in counts.where(quality.rejected(cutoffs)).collect()} == {2000}


def test_filters_judge_each_row_whatever_its_id_and_columns(spark):
    texts = [sentence(1), sentence(1), sentence(2), sentence(3) + " " + sentence(4), None, ""]
    rows = [(None, text, 1, 2, 3, 4) for text in texts] + [(7, texts[0], 1, 2, 3, 4), (7, texts[0], 1, 2, 3, 4), (8, texts[2], 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _first int, row int, document int")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(7, texts[0]), (8, texts[2]), (0, texts[3]), (0, "")])
    clean = decontamination.keep_clean(docs, spark.createDataFrame([(1, sentence(4))], "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == len(rows) - 1


def test_filters_write_no_copy_of_the_documents(spark, tmp_path):
    # Made-up pages that do not compress; two of them share a text, one holds a benchmark item.
    pages = [(i, sentence(max(i, 1)), random.Random(i).randbytes(200_000)) for i in range(20)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, page binary")
    docs.write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    items = spark.createDataFrame([(1, sentence(4))], "item_id long, text string")
    scratch = Path(scratch_root(spark))
    size = lambda: sum(f.stat().st_size for f in scratch.rglob("*.parquet") if f.is_file())
    for keep, gone in ((simhash.keep_first, 1), (lambda df: decontamination.keep_clean(df, items), 4)):
        before = size()
        assert {r["doc_id"]: bytes(r["page"]) for r in keep(docs).collect()} == {i: page for i, _, page in pages if i != gone}
        assert size() - before < 1_000_000


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('long ', 20000) as text")
    found = common.map_texts(texts, sizes, "n long, size long").collect()
    assert sum(r["n"] for r in found) == 300
    assert max(r["size"] for r in found) < common.BATCH_BYTES + 200_000
