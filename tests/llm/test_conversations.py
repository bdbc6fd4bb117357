"""Conversation repair against a search through all edits. All messages are made up for the tests."""

import hashlib
import random
import re
from functools import cache

from shelfprice.llm import conversations

ORDER = re.compile(r"(s?(ua)+)?").fullmatch


def cheapest(messages):
    """(cost, letters, repaired messages) by trying every edit; inserted messages are tried up to two at a place."""

    @cache
    def best(at, last):
        options = []
        if at == len(messages):
            if last in ("", "a"):
                return 0, "", ()
        else:
            role, text, fault = messages[at]
            options.append((3, "D", None, at + 1, last))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                options += [(late, "K", (role, text), at + 1, role[:1])] if role else []
                options += [(2 + late, "R", (to, text), at + 1, to[0]) for to in ("user", "assistant")]
        found = [(0, "", (), at, last, options)]
        results = []
        for inserted in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
            now, fits = last, True
            for role in inserted:
                fits &= (now, role[0]) in follows
                now = role[0]
            if not fits:
                continue
            head = (2 * len(inserted), "I" * len(inserted), tuple((r, "") for r in inserted))
            if at == len(messages):
                if now in ("", "a"):
                    results.append(head)
                continue
            for cost, letter, kept, to, end in options:
                end = now if letter == "D" else end
                if letter != "D" and (now, end) not in follows:
                    continue
                rest = best(to, end)
                results.append((head[0] + cost + rest[0], head[1] + letter + rest[1], head[2] + ((kept,) if kept else ()) + rest[2]))
        return min(results, key=lambda r: r[:2]) if results else (10**9, "", ())

    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    return best(0, "")


def summary(rows):
    rows = sorted(((t, r or " ", x or " " if x is None else x) for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, *m[1:]))
    seen, messages = set(), []
    for _, role, text in rows:
        plain = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else None
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, letters, repaired = cheapest(tuple(messages))
    assert ORDER("".join(role[0] for role, _ in repaired))
    faults = [f for *_, f in messages]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in conversations.FAULTS[1:]), illegal, cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def made_up():
    rng = random.Random(4)
    for conv in range(400):
        for _ in range(rng.randrange(1, 9)):
            yield (conv, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
                   rng.choice(["Yes.", "No!", "Why? ", "and then", "é\n", "", None, " \t", f"{rng.random()}."]), "extra")


def test_faults_costs_and_repairs_match_a_full_search(spark):
    rows = list(made_up())
    found = conversations.repair_summary(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string"))
    got = {row[0]: tuple(row)[1:] for row in found.collect()}
    assert got == {conv: summary([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_repaired_messages_are_in_order(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "user", "Again."), (None, 1, "assistant", "Sure."), (1, 3, "assistant", "Yes.")]
    got = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r["position"]) if r["conv_id"] == 1] == [
        (0, "K", "user", "Hello."), (1, "D", "user", "Hello."), (2, "I", "assistant", ""), (3, "K", "user", "Again."), (4, "K", "assistant", "Yes.")]
    assert [r["edit"] for r in got if r["conv_id"] is None] == ["I", "K"]


def test_long_conversations_leave_few_open_edits():
    rng = random.Random(9)
    repair, most, given = conversations.Repair(), 0, 0

    def messages():
        nonlocal most
        for i in range(20_000):
            most = max(most, repair.open)
            yield rng.choice(["user", "assistant"]), f"{i}.", None

    for _ in conversations.edits_of(messages(), repair):
        given += 1
    assert given >= 20_000 and most < 500


def test_empty_table_gives_empty_result(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_summary(none).count() == conversations.repair_conversations(none).count() == 0
