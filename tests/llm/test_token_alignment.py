"""Token alignment against whole texts encoded at once and compared byte by byte. The texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfprice.llm import token_alignment

TEXTS = [
    None, "", " ", "a", "a ", " a", "two  spaces   and\ttabs \n new\n\nlines 　 wide  ", "It's 12,345.67 o'clock , isn't it?",
    "日本語のテキスト、これは長い。" * 5, "naïve façade Übergröße", "emoji 👩‍👩‍👧 here", "<|endoftext|> </s> <s> <0x41>", "low ▁ line", "x" * 3000,
    "the river stone window lantern\nmarket. The river\r\n", "\x00 zero", "a  ", "\n", "é ́",
]


def expected(texts, path_a, path_b):
    tokenizer, pieces = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    tokenizer.encode_special_tokens = True
    byte = token_alignment.letter_bytes()
    every = []
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
                 for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                a = b = []
        of_a, of_b = ([n for n, (_, t) in enumerate(tokens) for _ in t] for tokens in (a, b))
        links = sorted(set(zip(of_a, of_b)))
        ends = lambda of: {i + 1 for i in range(len(of)) if i + 1 == len(of) or of[i] != of[i + 1]}
        groups, at = [], 0
        for end in sorted(ends(of_a) & ends(of_b)):
            groups.append("|".join(",".join(str(t[n][0]) for n in sorted(set(of[at:end]))) for t, of in ((a, of_a), (b, of_b))))
            at = end
        every.append((len(a), len(b), ";".join(groups), [(a[x][0], b[y][0]) for x, y in links]))
    often = Counter(pair for *_, links in every for pair in links)
    most = {}
    for (_, b), n in often.items():
        most[b] = max(n, most.get(b, 0))
    return {i: (n_a, n_b, groups.count("|"), len(links), sum(often[p] == most[p[1]] for p in links), sum(often[p] for p in links), groups)
            for i, (n_a, n_b, groups, links) in enumerate(every)}


@pytest.mark.parametrize("common, units", [(10**6, 10**6), (20, 3), (0, 10**6)])
def test_groups_links_and_counts_match_whole_texts(spark, monkeypatch, common, units):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "MOST_UNITS", units)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["a", "the", " ", "\n", "é", "1", ".", "　", "'s", "▁"][:9 + i % 2]) for _ in range(60)) for i in range(60)]
    got = token_alignment.align_tokenizers(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int"), *paths)
    want = expected(texts, *paths)
    for row in got.collect():
        assert tuple(row)[1:] == want.pop(row["doc_id"]), texts[row["doc_id"]]
    assert not want


def test_common_ends_are_the_intersection():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(60), rng.randrange(40))) for _ in range(2))
        in_a, in_b = token_alignment.common_ends(a, b)
        assert [a[i] for i in in_a] == [b[j] for j in in_b] == sorted(set(a) & set(b))


def test_empty_table_gives_empty_result(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
