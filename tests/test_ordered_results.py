"""Per-command results of the in-order replay against a one-command-at-a-time replay."""

import os
import random

import pytest

from shelfprice.operators import commands as C
from shelfprice.operators import deals as D
from shelfprice.settings import Params
from shelfprice.sources.tables import read_prices, read_table

CMD_SCHEMA = "seq long, uid string, command string, code string, language_code string"


def _flip(v, a, b):
    return b if v == a else a


def _empty(command, uid, pairs, deals):
    if command == "/list":
        return None if any(p[0] == uid for p in pairs) else "empty"
    if command == "/alert":
        return None if any(p[0] == uid and p[1] in deals for p in pairs) else "empty"
    return None


def one_at_a_time(cmds, users, pairs, skus, deals=frozenset()):
    """The bot's own order: each command reads and changes the state of the ones before."""
    deals = set(deals) & set(skus)
    state = {u: [lang, sub] for u, lang, sub in users}
    pairs = set(pairs)
    out = []
    for seq, uid, command, code, lc in sorted(cmds, key=lambda r: r[0]):
        present = uid in state
        if command == "/bye":
            # Leaving deletes the sender's watch rows whether or not they are registered.
            pairs = {p for p in pairs if p[0] != uid}
        if command == "/start":
            if present:
                out.append((seq, uid, command, state[uid][0], "repeat"))
            else:
                lang = "zh" if lc == "zh" else "en"
                state[uid] = [lang, "n"]
                out.append((seq, uid, command, lang, "new"))
        elif not present:
            status = "na" if command in ("/sub", "/edit") else _empty(command, uid, pairs, deals)
            out.append((seq, uid, command, "na", status))
        elif command == "/sub":
            state[uid][1] = _flip(state[uid][1], "y", "n")
            out.append((seq, uid, command, state[uid][0], state[uid][1]))
        elif command == "/lang":
            state[uid][0] = _flip(state[uid][0], "en", "zh")
            out.append((seq, uid, command, state[uid][0], None))
        elif command == "/edit":
            if code not in skus:
                status = "na"
            elif (uid, code) in pairs:
                pairs.discard((uid, code))
                status = "remove"
            else:
                pairs.add((uid, code))
                status = "add"
            out.append((seq, uid, command, state[uid][0], status))
        elif command == "/bye":
            out.append((seq, uid, command, state[uid][0], None))
            del state[uid]
        else:
            out.append((seq, uid, command, state[uid][0], _empty(command, uid, pairs, deals)))
    return out


def _order(t):
    return tuple((v is None, "" if v is None else str(v)) for v in t)


def _check(spark, cmds, users, pairs, skus, params, deals=()):
    c = spark.createDataFrame(cmds, CMD_SCHEMA)
    u = spark.createDataFrame(users, "user_id string, display_language string, is_subscribed string")
    w = spark.createDataFrame(pairs, "user_id string, sku string")
    p = spark.createDataFrame([(s,) for s in skus], "sku string")
    d = spark.createDataFrame([(x, "y") for x in deals] + [(x, "n") for x in skus if x not in deals],
                              "sku string, is_deal string")
    got = [tuple(r) for r in C.replay_command_results(c, u, w, p, d, params).collect()]
    want = one_at_a_time(cmds, users, pairs, set(skus), set(deals))
    assert sorted(got, key=_order) == sorted(want, key=_order)


def test_made_up_log_with_a_hot_user(spark):
    # A made-up log: user "1" sends most commands; "3" is not stored; "4" has an orphan watch row.
    rng = random.Random(11)
    kinds = ["/start", "/sub", "/lang", "/edit", "/bye", "/list", "/help", "/alert", "/plot"]
    weights = [3, 4, 4, 6, 1, 2, 1, 1, 1]
    cmds = []
    for seq in range(1, 700):
        uid = "1" if rng.random() < 0.6 else rng.choice(["2", "3", "4", "5"])
        kind = rng.choices(kinds, weights)[0]
        code = rng.choice(["P1", "P2", "P3", "NOPE"]) if kind == "/edit" else ""
        cmds.append((seq * 3, uid, kind, code, rng.choice(["en", "zh", "zh-hans", None])))
    users = [("1", "en", "n"), ("2", "zh", "y"), ("5", "en", "y")]
    pairs = [("1", "P1"), ("1", "P1"), ("2", "P2"), ("4", "P3")]
    _check(spark, cmds, users, pairs, ["P1", "P2", "P3"], Params(prefix_slices=8), deals=["P2", "GONE"])


def test_rejoin_and_repeats(spark):
    # A made-up log: leave while absent, repeat /start, leave and come back with new values.
    cmds = [(1, "1", "/bye", "", "en"), (2, "1", "/start", "", "zh"), (3, "1", "/start", "", "en"),
            (4, "1", "/edit", "P1", "en"), (5, "1", "/sub", "", "en"), (6, "1", "/bye", "", "en"),
            (7, "1", "/bye", "", "en"), (8, "1", "/edit", "P1", "en"), (9, "1", "/start", "", "en"),
            (10, "1", "/edit", "P1", "en"), (11, "1", "/lang", "", "en"), (12, "1", "/sub", "", "en"),
            (13, "2", "/sub", "", "en"), (14, "2", "/edit", "P1", "en"), (15, "2", "/edit", "P1", "en"),
            (16, "4", "/start", "", "en"), (17, "4", "/edit", "P1", "en"),
            (18, "5", "/bye", "", "en"), (19, "5", "/start", "", "zh"), (20, "5", "/edit", "P1", "en"),
            (21, "5", "/list", "", "en"), (22, "5", "/alert", "", "en"), (23, "5", "/edit", "P1", "en"),
            (24, "5", "/list", "", "en"), (25, "6", "/list", "", "en"), (26, "2", "/alert", "", "en")]
    users = [("2", "zh", "n")]
    # Users 4 and 5 are not registered but have watch rows; only 5 leaves before joining.
    pairs = [("2", "P1"), ("4", "P1"), ("5", "P1")]
    _check(spark, cmds, users, pairs, ["P1"], Params(prefix_slices=3), deals=["P1"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_given_log(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    scanned, _ = C.message_scan(read_table(spark, base, "messages"))
    parsed = C.parse_commands(scanned).select("seq", "uid", "command", "code", "language_code")
    cmds = [tuple(r) for r in parsed.collect()]
    users = [tuple(r) for r in read_table(spark, base, "chat_users").select(
        "user_id", "display_language", "is_subscribed").collect()]
    pairs = [tuple(r) for r in read_table(spark, base, "watchlists").select("user_id", "sku").collect()]
    skus = sorted({r.sku for r in read_table(spark, base, "products").select("sku").collect()})
    deals = D.build_deals(read_prices(spark, base), read_table(spark, base, "supermarkets"))
    deal_skus = sorted({r.sku for r in deals.where("is_deal = 'y'").collect()})
    _check(spark, cmds, users, pairs, skus, Params(), deals=deal_skus)
