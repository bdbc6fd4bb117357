"""Personal data in documents: exact patterns, and a span classifier trained without labels.

Email addresses, IP addresses, card numbers and international phone numbers are found by
pattern and always count. Other spellings (numbers without a country code, "name at host
dot com") are candidates only. Three labelers vote on every span: its format, a gazetteer
of known endings and prefixes, and the words before it. Expectation maximisation estimates
how reliable each labeler is from how they agree over the whole corpus, and a logistic
classifier trained on the resulting probabilities decides which candidates count.

Spans that look alike to the labelers and the classifier share a pattern. There are only a
few hundred patterns, so the corpus is counted by Spark and the models are fitted on the
counts, whatever the number of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import map_texts, table, text_slices

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")
SPELLED_HOST = re.compile(r"(?: at | ?[\[(]at[\])] ?)[a-z0-9-]{1,63}(?: dot | ?[\[(]dot[\])] ?|\.)[a-z]{2,12}\b")
SPELLED_NAME = re.compile(r"[\w.+-]{1,64}$")

# Endings of mail hosts and service prefixes of phone numbers.
KNOWN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
KNOWN_PREFIXES = {"800", "844", "855", "866", "877", "888", "0800", "0900"}
# Words that announce a span of each kind.
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|write|contact|reach|schreib|écri|correo)"),
    "phone": re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax|ring|anruf|appel|llam)"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|karte|carte|tarjeta)"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|from)\b"),
}

SLICE_BYTES = 2_000_000  # of text that a worker holds as Python strings at once

REPORT = ["doc_id long", *(f"n_{kind} long" for kind in KINDS), "base_sha256 string", "spans string"]

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans found by pattern alone: (kind, start, end) in code points, by kind and start."""
    found, last = [], 0
    for m in HOST.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, last := m.end()))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def candidate_spans(text: str, exact: list[Span]) -> list[Span]:
    """Other spellings of phone numbers and email addresses that do not touch an exact span."""
    found = [("phone", m.start(), m.end()) for m in LOCAL_PHONE.finditer(text)]
    for m in SPELLED_HOST.finditer(text):
        if name := SPELLED_NAME.search(text, max(0, m.start() - 64), m.start()):
            found.append(("email", name.start(), m.end()))
    taken = sorted((start, end) for _, start, end in exact)
    free = []
    for kind, start, end in found:
        at = np.searchsorted([s for s, _ in taken], end) if taken else 0
        if not at or max(e for _, e in taken[:at]) <= start:
            free.append((kind, start, end))
    return free


def pattern_of(text: str, span: Span, exact: bool) -> str:
    """What the labelers and the classifier see of a span: kind, three votes and its shape.
    A vote is y (personal data), n (not) or - (no opinion)."""
    kind, start, end = span
    value = text[start:end]
    digits = sum(map(str.isdigit, value))
    if exact:
        form = "y"
    elif kind == "phone":
        form = "y" if digits in (10, 11) else "n" if digits < 9 else "-"
    else:
        form = "y" if re.search(r"[\[(]", value) else "-"
    if kind == "email":
        known = "y" if re.split(r"\W", value.rstrip(")]"))[-1] in KNOWN_ENDINGS else "n"
    elif kind == "phone":
        known = "y" if re.search("[0-9]+", value)[0] in KNOWN_PREFIXES else "-"
    else:
        known = "-"
    before = text[max(0, start - 40):start]
    cue = "y" if CUES[kind].search(before) else "n" if not exact and re.search(r"[0-9=]\W*$", before) else "-"
    return f"{kind}{form}{known}{cue}{min(digits, 19) // 4}"


def vote_matrix(patterns: list[str]) -> np.ndarray:
    """Votes as numbers, one row per pattern: 0 no opinion, 1 yes, 2 no."""
    return np.array([["-yn".index(v) for v in p[-4:-1]] for p in patterns]).reshape(-1, 3)


def estimate(patterns: list[str], counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The probability that spans of each pattern are personal data, by expectation maximisation
    over the labelers' reliabilities, starting from their majority."""
    votes = vote_matrix(patterns)
    belief = 0.5 + 0.4 * np.tanh((votes == 1).sum(1) - (votes == 2).sum(1))
    for _ in range(rounds):
        log_odds = np.full(len(patterns), np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)))
        for j in range(votes.shape[1]):
            given = np.array([[(weight * (votes[:, j] == v)).sum() + prior for v, prior in enumerate(priors)]
                              for weight, priors in ((counts * belief, (2, 2, 1)), (counts * (1 - belief), (2, 1, 2)))])
            given /= given.sum(1, keepdims=True)
            log_odds += np.log(given[0] / given[1])[votes[:, j]]
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def train_classifier(patterns: list[str], counts: np.ndarray, belief: np.ndarray, steps: int = 400) -> np.ndarray:
    """The classifier's probability for each pattern: logistic regression on kind, votes and digits."""
    votes = vote_matrix(patterns)
    features = np.column_stack([
        np.ones(len(patterns)), *[votes == v for v in (1, 2)],
        [[p.startswith(kind) for kind in KINDS] for p in patterns],
        [[p[-1] == str(size) for size in range(5)] for p in patterns],
    ]).astype(float)
    weight = np.sqrt(counts) / np.sqrt(counts).sum()
    w = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-features @ w))
        w += 2.0 * (features.T @ (weight * (belief - p)) - 0.001 * w)
    return 1 / (1 + np.exp(-features @ w))


def learn_patterns(documents: DataFrame) -> frozenset[str]:
    """The patterns of candidates that count as personal data, learned from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for part in text_slices(batches, "text", SLICE_BYTES):
            for text in part["text"].to_pylist():
                if text:
                    exact = exact_spans(text)
                    seen.update(pattern_of(text, span, True) for span in exact)
                    seen.update("?" + pattern_of(text, span, False) for span in candidate_spans(text, exact))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"])

    rows = map_texts(documents.select("text"), count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return frozenset()
    patterns, counts = [r["pattern"] for r in rows], np.array([r["n"] for r in rows], float)
    names = [p.lstrip("?") for p in patterns]
    accepted = train_classifier(names, counts, estimate(names, counts)) >= 0.5
    return frozenset(name for p, name, yes in zip(patterns, names, accepted) if yes and p[0] == "?")


def all_spans(text: str, patterns: frozenset[str]) -> tuple[list[Span], list[Span]]:
    """(exact spans, exact spans and accepted candidates), each by kind and start."""
    exact = exact_spans(text)
    more = [span for span in candidate_spans(text, exact) if pattern_of(text, span, False) in patterns]
    return exact, sorted(exact + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of each document (doc_id, text), searched in its whole text.

    Returns one row per row of `documents`: doc_id, n_email, n_ip, n_card and n_phone (exact
    spans), base_sha256 (checksum of the exact spans) and spans (all spans as kind:start:end,
    in code points, comma-joined). A null or empty text has no spans; other columns are ignored.
    """
    patterns = learn_patterns(documents)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = []
            for text in part["text"].to_pylist():
                exact, every = all_spans(text or "", patterns)
                n = Counter(kind for kind, _, _ in exact)
                rows.append((*(n[kind] for kind in KINDS), hashlib.sha256(join(exact).encode()).hexdigest(), join(every)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, zip(*rows))], [column.split()[0] for column in REPORT])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), report, ", ".join(REPORT))


def mask(text: str | None, patterns: frozenset[str]) -> str | None:
    """`text` with every span of personal data replaced by its kind."""
    spans = all_spans(text, patterns)[1] if text else []
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def masked(batches: Iterator[pa.RecordBatch], patterns: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """The batches with masked `text`, in slices of about SLICE_BYTES, so that neither a worker nor
    Spark holds a second copy of a whole batch."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        at = part.schema.get_field_index("text")
        field = part.schema.field(at)
        yield part.set_column(at, field, pa.array([mask(text, patterns) for text in part["text"].to_pylist()], field.type))


def redact(documents: DataFrame) -> DataFrame:
    """`documents` with every span of personal data in `text` replaced by its kind, as in <email>.
    All other columns and texts without personal data stay as they are."""
    patterns = learn_patterns(documents)
    return map_texts(documents, lambda batches: masked(batches, patterns), documents.schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a tables folder."""
    return find_personal_data(table(spark, folder, "documents"))
