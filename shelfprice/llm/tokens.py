"""Fast encoding of whole texts with a word-level BPE tokenizer file.

The tokenizer lower-cases a text, splits it at white space and between letters, digits and
signs, and encodes each part by itself. So a batch of texts is reduced to its distinct
words and those to their distinct parts, whose ids are remembered, and the ids of the
texts are gathered from them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words of these characters can be lower-cased and split before the tokenizer sees them.
PLAIN = "^[\x21-\x7eÀ-ÖØ-öø-į]*$"
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
SINGLE = re.compile(r"[a-zß-öø-į]+|[0-9]|[!-/:-@\[-`{-~]+|'[a-z]+").fullmatch
BYTE_ALPHABET = ByteLevel(add_prefix_space=False, use_regex=False)


class Memory(dict):
    """A dictionary that computes missing values and starts afresh when it is full."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def gather(values: np.ndarray, ends: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments of `values` named by `index`, joined, and where each ends. Segment i ends at ends[i]."""
    sizes = np.diff(ends, prepend=0)
    chosen = sizes[index]
    joined = np.cumsum(chosen)
    shift = (ends - sizes)[index] - (joined - chosen)
    return values[np.repeat(shift, chosen) + np.arange(chosen.sum())], joined


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct space-separated words of the texts, the words in order as indexes into them,
    and where each text ends in that order."""
    lists = pc.split_pattern(texts, " ")
    distinct = lists.flatten().dictionary_encode()
    return distinct.dictionary, distinct.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())


class TextEncoder:
    """Token ids of texts by the tokenizer file at `path`, without special tokens added."""

    def __init__(self, path: str, most_parts: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts = Memory(self._part, most_parts)

    def _part(self, part: str) -> bytes:
        if SINGLE(part):  # nothing to normalize or split
            letters = part if part.isascii() else BYTE_ALPHABET.pre_tokenize_str(part)[0][0]
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and where each text's ids end; a null has none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        words, word_of, text_ends = split(texts)
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring(words, "<|")))
        parts, part_of, word_ends = split(
            pc.if_else(plain, pc.replace_substring_regex(pc.utf8_lower(words), PARTS, r"\0 "), words))
        ids = [self.parts[part] for part in parts.to_numpy(zero_copy_only=False)]
        part_ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        word_ids, id_ends = gather(np.frombuffer(b"".join(ids), "<u4"), part_ends, part_of)
        ids_of_words, ends = gather(word_ids, np.append(0, id_ends)[word_ends], word_of)
        return ids_of_words, np.append(0, ends)[text_ends]
