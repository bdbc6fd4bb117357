from datetime import datetime, timedelta

from shelfprice.operators import commands as C

from .builders import MESSAGE_SCHEMA

USER = 42
LINK = "https://example.org/opw/product/P01"
# A made-up chat log of one user; only SKU P01 exists.
LOG = [
    (1, "/sub", "en"), (2, "/start", "zh-hans"), (3, "/start", "zh"), (4, "/sub", "en"),
    (5, LINK, "en"), (6, "/lang", "en"), (7, LINK + "?x=1", "en"), (8, LINK, "en"), (9, LINK, "en"),
    (10, "/P01", "en"), (11, "/p01", "en"), (12, "/bye", "en"), (13, "/start", "zh"),
]


def _messages(spark, log, user=USER):
    t0 = datetime(2025, 6, 1)
    rows = [(seq, t0 + timedelta(minutes=seq),
             {"date": t0, "text": text, "from": {"id": user, "first_name": "Ann", "language_code": lc}})
            for seq, text, lc in log]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _cmds(spark, log, user=USER):
    scanned, _ = C.message_scan(_messages(spark, log, user))
    return C.parse_commands(scanned)


def _empty_users(spark):
    return spark.createDataFrame([], "user_id string, display_language string, is_subscribed string")


def _products(spark):
    return spark.createDataFrame([("P01",)], "sku string")


def test_parse(spark):
    got = {r.seq: (r.command, r.code) for r in _cmds(spark, LOG).collect()}
    assert got[1] == ("/sub", "")
    assert got[5] == ("/edit", "P01")
    assert got[7] == ("/edit", "P01?x=1")
    assert got[10] == ("/plot", "P01")
    assert got[11] == ("/unknown", "")


def test_parse_odd_texts(spark):
    # Made-up texts: blank, null, bot-suffixed, wrong case, a link after words.
    log = [(1, "   ", "en"), (2, None, "en"), (3, "/start@Bot", "en"), (4, "/START", "en"),
           (5, "see https://x.org/opw/product/p9 now\nnext", "en"), (6, "\t/help  more", "en")]
    got = {r.seq: (r.command, r.code) for r in _cmds(spark, log).collect()}
    assert got == {1: ("/error", ""), 2: ("/error", ""), 3: ("/unknown", ""), 4: ("/unknown", ""),
                   5: ("/edit", "p9 now"), 6: ("/help", "")}


def test_replay_final_state(spark):
    cmds = _cmds(spark, LOG)
    users = C.replay_user_state(cmds, _empty_users(spark)).collect()
    assert [(r.user_id, r.display_language, r.is_subscribed) for r in users] == [(str(USER), "zh", "n")]
    watch = C.replay_watchlist_state(
        cmds, _empty_users(spark), spark.createDataFrame([], "user_id string, sku string"),
        _products(spark)).collect()
    assert watch == []


def test_replay_before_leaving(spark):
    cmds = _cmds(spark, LOG[:11])
    users = C.replay_user_state(cmds, _empty_users(spark)).collect()
    assert [(r.display_language, r.is_subscribed) for r in users] == [("zh", "y")]
    watch = C.replay_watchlist_state(
        cmds, _empty_users(spark), spark.createDataFrame([], "user_id string, sku string"),
        _products(spark)).collect()
    assert [(r.user_id, r.sku) for r in watch] == [(str(USER), "P01")]


def test_registration_and_toggles(spark):
    cmds = _cmds(spark, LOG)
    reg, new = C.register_users(cmds, _empty_users(spark))
    assert {r.seq: (r.status, r.language) for r in reg.collect()} == {
        2: ("new", "en"), 3: ("repeat", "en"), 13: ("repeat", "en")}
    assert [(r.display_language, r.is_subscribed) for r in new.collect()] == [("en", "n")]
    stored = spark.createDataFrame([(str(USER), "en", "n")],
                                   "user_id string, display_language string, is_subscribed string")
    subs = {r.seq: r.status for r in C.toggle_subscriptions(cmds, stored).collect()}
    assert subs == {1: "y", 4: "n"}
    edits = {r.seq: (r.status, r.valid) for r in C.toggle_watchlists(
        cmds, stored, spark.createDataFrame([], "user_id string, sku string"), _products(spark)).collect()}
    assert edits == {5: ("add", True), 7: ("na", False), 8: ("remove", True), 9: ("add", True)}
    byes = {r.seq: r.language for r in C.remove_users(cmds, stored).collect()}
    assert byes == {12: "en"}
