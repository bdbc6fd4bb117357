"""Chat commands over the whole message log at once.

The bot applies one command per request; here each kind of command is a job
over every user's commands. Per-user answers come from aggregates (map-side
combined, so a very active sender does not overload one task) joined back to
the commands by `join_per_key`, which cuts a sender's rows into parts; running
counts and sums use `keyed_prefix_count` and `keyed_running_sums`, which split a
key's rows into time slices.

User ids are compared as decimal text, as stored in the user table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import BOT_COMMANDS, DEFAULT, Params, checkpointed
from .sequence import join_per_key, keyed_prefix_count, keyed_running_sums, order_range

LINK_MARK = "/opw/product/"


def message_scan(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(commands, rejected): one row per distinct update with a message; the rest set aside.

    Redelivered updates are exact copies, so one row per update_id is kept.
    """
    kept = unpacked(messages.where(F.col("message").isNotNull()).dropDuplicates(["update_id"]))
    rejected = messages.where(F.col("message").isNull())
    return kept, rejected


def unpacked(messages: DataFrame, *more: str) -> DataFrame:
    """The fields of each message, and the columns `more` as they are."""
    return messages.select(
        F.col("update_id").alias("seq"),
        F.col("message.from.id").alias("user_id"),
        F.col("message.text").alias("text"),
        F.col("message.from.first_name").alias("first_name"),
        F.col("message.from.language_code").alias("language_code"),
        *more,
    )


def parse_commands(scanned: DataFrame) -> DataFrame:
    """Adds command and code, and `uid`, the sender id as decimal text.

    A product link is '/edit' with the rest of its line as code; otherwise the
    first word decides: '/' + optional 'P' + digit is '/plot' (code: the word
    without its first character), a listed command is itself, blank text is
    '/error' and anything else '/unknown'.
    """
    text = F.col("text")
    has_link = text.contains(LINK_MARK)
    link_code = F.regexp_extract(text, r"/opw/product/([^\n]*)", 1)
    word = F.regexp_extract(F.coalesce(text, F.lit("")), r"(?U)^\s*(\S+)", 1)
    is_plot = word.rlike(r"/P?[0-9]")
    command = (
        F.when(has_link, F.lit("/edit"))
        .when(word == "", F.lit("/error"))
        .when(is_plot, F.lit("/plot"))
        .when(word.isin(*BOT_COMMANDS), word)
        .otherwise(F.lit("/unknown"))
    )
    code = (
        F.when(has_link, link_code)
        .when((word != "") & is_plot, F.substring(word, 2, 1 << 30))
        .otherwise(F.lit(""))
    )
    return scanned.withColumn("command", command).withColumn("code", code).withColumn(
        "uid", F.col("user_id").cast("string")
    )


def last_goodbyes(messages: DataFrame) -> DataFrame:
    """(leaver, last_bye): the update of each sender's last /bye."""
    said = parse_commands(unpacked(messages.where(F.col("message").isNotNull()))).where((F.col("command") == "/bye") & F.col("user_id").isNotNull())
    return said.groupBy(F.col("user_id").alias("leaver")).agg(F.max("seq").alias("last_bye"))


def forget_leavers(messages: DataFrame, goodbyes: DataFrame) -> DataFrame:
    """The message log without what people wrote up to their last /bye; all other rows stay as they are.

    Pass `goodbyes` as a written table: Spark then sees its size, and can split a sender with very many messages.
    """
    erased = (F.col("message.from.id") == F.col("leaver")) & (F.col("update_id") <= F.col("last_bye"))
    return messages.join(goodbyes, erased, "left_anti")


def _users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").alias("uid"),
        F.col("display_language").alias("stored_language"),
        F.col("is_subscribed").alias("stored_subscribed"),
    )


def user_language(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """The sender's stored language, or 'na' for unregistered senders."""
    j = cmds.join(_users(users), "uid", "left")
    return j.select("seq", F.col("uid").alias("user_id"),
                    F.coalesce("stored_language", F.lit("na")).alias("language"))


def start_language(language_code):
    return F.when(language_code == F.lit("zh"), F.lit("zh")).otherwise(F.lit("en"))


def register_users(cmds: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, new_users): 'new' for an unregistered user's first /start, else 'repeat'."""
    starts = cmds.where(F.col("command") == "/start")
    first = starts.groupBy("uid").agg(F.min(F.struct("seq", "language_code")).alias("f"))
    j = join_per_key(starts, first, ["uid"], "seq").join(_users(users), "uid", "left")
    known = F.col("stored_language").isNotNull()
    is_new = (~known) & (F.col("seq") == F.col("f.seq"))
    results = j.select(
        "seq",
        F.col("uid").alias("user_id"),
        F.when(is_new, "new").otherwise("repeat").alias("status"),
        F.coalesce(F.col("stored_language"), start_language(F.col("f.language_code"))).alias("language"),
    )
    newcomers = first.join(_users(users), "uid", "left_anti").select(
        F.col("uid").alias("user_id"),
        start_language(F.col("f.language_code")).alias("display_language"),
        F.lit("n").alias("is_subscribed"),
    )
    return results, newcomers


def _flip(value, times_odd, a: str, b: str):
    return F.when(times_odd, F.when(value == a, b).otherwise(a)).otherwise(value)


def toggle_subscriptions(cmds: DataFrame, users: DataFrame, params: Params = DEFAULT,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    """k-th /sub of a known user: stored subscription flipped k times; unknown users get 'na'.

    `bounds`, a (min, max) covering every seq, saves reading the range again.
    """
    subs = cmds.where(F.col("command") == "/sub").select("seq", "uid")
    k = keyed_prefix_count(subs, ["uid"], "seq", params.prefix_slices, bounds=bounds)
    j = k.join(_users(users), "uid", "left")
    known = F.col("stored_language").isNotNull()
    status = _flip(F.col("stored_subscribed"), (F.col("k") % 2) == 1, "y", "n")
    return j.select(
        "seq", F.col("uid").alias("user_id"),
        F.when(known, F.col("stored_language")).otherwise("na").alias("language"),
        F.when(known, status).otherwise("na").alias("status"),
    )


def toggle_languages(cmds: DataFrame, users: DataFrame, params: Params = DEFAULT,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """k-th /lang of a known user: stored language flipped k times; unknown users get 'na'."""
    langs = cmds.where(F.col("command") == "/lang").select("seq", "uid")
    k = keyed_prefix_count(langs, ["uid"], "seq", params.prefix_slices, bounds=bounds)
    j = k.join(_users(users), "uid", "left")
    known = F.col("stored_language").isNotNull()
    flipped = _flip(F.col("stored_language"), (F.col("k") % 2) == 1, "en", "zh")
    return j.select("seq", F.col("uid").alias("user_id"),
                    F.when(known, flipped).otherwise("na").alias("language"))


def watch_pairs(watchlists: DataFrame) -> DataFrame:
    """Distinct (uid, sku) pairs of the stored watchlists."""
    return watchlists.select(F.col("user_id").alias("uid"), "sku").distinct()


def toggle_watchlists(cmds: DataFrame, users: DataFrame, watchlists: DataFrame,
                      products: DataFrame, params: Params = DEFAULT,
                      bounds: tuple[int, int] | None = None) -> DataFrame:
    """Each product link flips its (user, code) pair: 'add' if absent, 'remove' if present.

    Unknown users get ('na', 'na', false); unknown codes (stored language, 'na', false).
    """
    edits = cmds.where(F.col("command") == "/edit").select("seq", "uid", "code")
    skus = products.select(F.col("sku").alias("code")).distinct().withColumn("_valid", F.lit(True))
    j = edits.join(_users(users).select("uid", "stored_language"), "uid", "left").join(
        skus, "code", "left"
    )
    known = F.col("stored_language").isNotNull()
    valid = known & F.col("_valid").isNotNull()
    flips = keyed_prefix_count(j.where(valid), ["uid", "code"], "seq", params.prefix_slices,
                               bounds=bounds)
    pairs = watch_pairs(watchlists).select("uid", F.col("sku").alias("code"), F.lit(True).alias("_had"))
    flips = flips.join(pairs, ["uid", "code"], "left")
    present_before = F.coalesce(F.col("_had"), F.lit(False)) != ((F.col("k") - 1) % 2 == 1)
    applied = flips.select(
        "seq", "uid", "code", F.col("stored_language").alias("language"),
        F.when(present_before, "remove").otherwise("add").alias("status"), F.lit(True).alias("valid"),
    )
    refused = j.where(~valid).select(
        "seq", "uid", "code",
        F.when(known, F.col("stored_language")).otherwise("na").alias("language"),
        F.lit("na").alias("status"), F.lit(False).alias("valid"),
    )
    return applied.unionByName(refused).withColumnRenamed("uid", "user_id")


def remove_users(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """First /bye of a known user gives their stored language; later ones and unknown users 'na'."""
    byes = cmds.where(F.col("command") == "/bye").select("seq", "uid")
    first = byes.groupBy("uid").agg(F.min("seq").alias("_first"))
    j = join_per_key(byes, first, ["uid"], "seq").join(_users(users).select("uid", "stored_language"), "uid", "left")
    gives = F.col("stored_language").isNotNull() & (F.col("seq") == F.col("_first"))
    return j.select("seq", F.col("uid").alias("user_id"),
                    F.when(gives, F.col("stored_language")).otherwise("na").alias("language"))


def lifetimes(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Per user seen in the log or the table: how their last lifetime starts.

    Columns: uid, stored (bool), last_bye (seq or null), open_seq (seq from which
    the user is present to the end; null with `from_start` when present from the
    start; null otherwise), open_language (language set by that /start).
    """
    rel = cmds.where(F.col("command").isin("/start", "/sub", "/lang", "/bye")).select(
        "seq", "uid", "command", "language_code"
    )
    byes = rel.groupBy("uid").agg(
        F.max(F.when(F.col("command") == "/bye", F.col("seq"))).alias("last_bye")
    )
    after = join_per_key(rel, byes, ["uid"], "seq").where(
        F.col("last_bye").isNull() | (F.col("seq") > F.col("last_bye"))
    )
    opens = after.where(F.col("command") == "/start").groupBy("uid").agg(
        F.min(F.struct("seq", "language_code")).alias("o")
    )
    stored = _users(users).select("uid", F.lit(True).alias("stored"))
    life = byes.join(opens, "uid", "left").join(stored, "uid", "full").select(
        "uid",
        F.coalesce("stored", F.lit(False)).alias("stored"),
        "last_bye",
        F.col("o.seq").alias("open_seq"),
        start_language(F.col("o.language_code")).alias("open_language"),
    )
    from_start = F.col("stored") & F.col("last_bye").isNull()
    return life.withColumn("from_start", from_start)


def replay_user_state(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Final user table after applying /start, /sub, /lang and /bye in update order.

    A user present from the start and never leaving keeps the stored values,
    flipped once per /sub and /lang. Otherwise the user exists only if a /start
    follows their last /bye; values start from that /start and flip once per
    later /sub and /lang.
    """
    life = lifetimes(cmds, users)
    toggles = cmds.where(F.col("command").isin("/sub", "/lang")).select("seq", "uid", "command")
    counted = join_per_key(toggles, life, ["uid"], "seq").where(
        F.col("from_start") | (F.col("open_seq").isNotNull() & (F.col("seq") > F.col("open_seq")))
    )
    counts = counted.groupBy("uid").agg(
        F.count(F.when(F.col("command") == "/sub", 1)).alias("n_sub"),
        F.count(F.when(F.col("command") == "/lang", 1)).alias("n_lang"),
    )
    state = life.join(_users(users), "uid", "left").join(counts, "uid", "left")
    alive = F.col("from_start") | F.col("open_seq").isNotNull()
    base_lang = F.when(F.col("from_start"), F.col("stored_language")).otherwise(F.col("open_language"))
    base_sub = F.when(F.col("from_start"), F.col("stored_subscribed")).otherwise(F.lit("n"))
    n_sub = F.coalesce("n_sub", F.lit(0))
    n_lang = F.coalesce("n_lang", F.lit(0))
    return state.where(alive).select(
        F.col("uid").alias("user_id"),
        _flip(base_lang, (n_lang % 2) == 1, "en", "zh").alias("display_language"),
        _flip(base_sub, (n_sub % 2) == 1, "y", "n").alias("is_subscribed"),
    )


def replay_watchlist_state(cmds: DataFrame, users: DataFrame, watchlists: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Final watch pairs after the whole log.

    A /bye clears the user's pairs; a link edit flips its pair when the user is
    present at that point and the code is a stored SKU. So a pair's end state is
    its start state (empty after a /bye) flipped once per edit in the user's last
    lifetime.
    """
    life = lifetimes(cmds, users)
    skus = products.select(F.col("sku").alias("code")).distinct()
    edits = cmds.where(F.col("command") == "/edit").select("seq", "uid", "code").join(
        skus, "code", "left_semi"
    )
    applied = join_per_key(edits, life, ["uid"], "seq").where(
        F.col("from_start") | (F.col("open_seq").isNotNull() & (F.col("seq") > F.col("open_seq")))
    )
    flips = applied.groupBy("uid", "code").agg(F.count(F.lit(1)).alias("n"))
    cleared = life.where(F.col("last_bye").isNotNull()).select("uid")
    start = watch_pairs(watchlists).join(cleared, "uid", "left_anti").select(
        "uid", F.col("sku").alias("code"), F.lit(True).alias("had")
    )
    pairs = start.join(flips, ["uid", "code"], "full")
    present = F.coalesce("had", F.lit(False)) != ((F.coalesce("n", F.lit(0)) % 2) == 1)
    return pairs.where(present).select(F.col("uid").alias("user_id"), F.col("code").alias("sku"))


def _is(command: str):
    """1 for rows of `command`, else 0."""
    return (F.col("command") == command).cast("long")


def replay_command_results(cmds: DataFrame, users: DataFrame, watchlists: DataFrame,
                           products: DataFrame, deals: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One result per command of the log, each answered against the state that the
    user's earlier commands left, as the bot answers them one at a time.

    Columns: seq, user_id, command, language, status. /start gives 'new' (language
    from the sender's language code) or 'repeat'; /sub the new subscription flag;
    /lang the new language; /edit 'add', 'remove' or 'na'; /bye the language of a
    present user; a command from an absent user gives language 'na'. /list gives
    'empty' when the sender watches nothing at that point and /alert when none of
    their watched SKUs is a current deal (`deals` rows with is_deal 'y'); other
    commands carry the user's language at that point and a null status.

    A user's log is cut into lifetimes by counting their earlier /bye rows; a
    lifetime opens at its first /start (lifetime 0 of a stored user is open from
    the start) and the subscription and language at each row are the opening
    values flipped by the parity of the toggles since the opening. Every step is
    a partial aggregate or a sliced running sum, so a very active user is spread
    over many tasks.
    """
    rows = cmds.select("seq", "uid", "command", "code", "language_code").withColumn("_bye", _is("/bye"))
    seqs = order_range(cmds, "seq")
    rows = keyed_running_sums(rows, ["uid"], "seq", ["_bye"], params.prefix_slices, bounds=seqs)
    # Checkpoints (in the session's checkpoint folder) keep the passes below from re-running those before.
    rows = checkpointed(rows.withColumn("_g", F.col("_bye_upto") - F.col("_bye")).drop("_bye", "_bye_upto"))
    opens = rows.where(F.col("command") == "/start").groupBy("uid", "_g").agg(
        F.min(F.struct("seq", "language_code")).alias("_o"))
    stored = _users(users).withColumn("_stored", F.lit(True))
    skus = products.select(F.col("sku").alias("code")).distinct().withColumn("_valid", F.lit(True))
    deal_codes = deals.where(F.col("is_deal") == "y").select(F.col("sku").alias("code")).join(
        skus, "code", "left_semi").distinct().withColumn("_deal", F.lit(1).cast("long"))
    start_pairs = watch_pairs(watchlists).select("uid", F.col("sku").alias("code")).join(
        deal_codes, "code", "left").groupBy("uid").agg(
        F.count(F.lit(1)).alias("_pairs0"), F.sum(F.coalesce("_deal", F.lit(0))).alias("_deals0"))
    # What is known of a lifetime is gathered first, so that the busiest sender's rows are joined only once.
    known = checkpointed(rows.select("uid", "_g").distinct().join(opens, ["uid", "_g"], "left").join(
        stored, "uid", "left").join(start_pairs, "uid", "left"))
    j = join_per_key(rows, known, ["uid", "_g"], "seq", "left")
    from_start = F.col("_stored").isNotNull() & (F.col("_g") == 0)
    open_seq = F.col("_o.seq")
    present = from_start | (open_seq.isNotNull() & (F.col("seq") > open_seq))
    j = checkpointed(j.withColumn("_present", present))
    live = F.col("_present").cast("long")
    j = j.withColumn("_sub", _is("/sub") * live).withColumn("_lang", _is("/lang") * live)
    j = keyed_running_sums(j, ["uid", "_g"], "seq", ["_sub", "_lang"], params.prefix_slices, bounds=seqs)

    base_lang = F.when(from_start, F.col("stored_language")).otherwise(start_language(F.col("_o.language_code")))
    base_sub = F.when(from_start, F.col("stored_subscribed")).otherwise(F.lit("n"))
    lang_now = _flip(base_lang, (F.col("_lang_upto") % 2) == 1, "en", "zh")
    lang_before = _flip(base_lang, ((F.col("_lang_upto") - F.col("_lang")) % 2) == 1, "en", "zh")
    sub_now = _flip(base_sub, (F.col("_sub_upto") % 2) == 1, "y", "n")
    j = j.withColumn("_lang_now", lang_now).withColumn("_lang_before", lang_before).withColumn("_sub_now", sub_now)

    edits = j.where((F.col("command") == "/edit") & F.col("_present")).join(skus, "code", "left")
    good = keyed_prefix_count(edits.where(F.col("_valid").isNotNull()).select("seq", "uid", "_g", "code"),
                              ["uid", "_g", "code"], "seq", params.prefix_slices, bounds=seqs)
    had = watch_pairs(watchlists).select("uid", F.col("sku").alias("code"), F.lit(0).cast("long").alias("_g"),
                                         F.lit(True).alias("_had"))
    flips = good.join(had, ["uid", "_g", "code"], "left")
    present_pair = F.coalesce(F.col("_had"), F.lit(False)) != ((F.col("k") - 1) % 2 == 1)
    edit_status = flips.select("seq", "code", F.when(present_pair, "remove").otherwise("add").alias("_edit"))

    # Watched pairs at each row: the stored pairs open lifetime 0, every applied edit
    # adds or removes one, and a sliced running sum of those steps gives the count.
    steps = edit_status.join(deal_codes, "code", "left").select(
        "seq", "_edit",
        F.when(F.col("_edit") == "add", 1).otherwise(-1).cast("long").alias("_step"),
        (F.when(F.col("_edit") == "add", 1).otherwise(-1) * F.coalesce("_deal", F.lit(0))).cast("long")
        .alias("_dstep"),
    )
    out = j.join(steps, "seq", "left").fillna(0, ["_step", "_dstep"])
    out = keyed_running_sums(out, ["uid", "_g"], "seq", ["_step", "_dstep"], params.prefix_slices,
                             bounds=seqs)
    first = F.col("_g") == 0
    pairs_before = (F.when(first, F.coalesce("_pairs0", F.lit(0))).otherwise(0)
                    + F.col("_step_upto") - F.col("_step"))
    deals_before = (F.when(first, F.coalesce("_deals0", F.lit(0))).otherwise(0)
                    + F.col("_dstep_upto") - F.col("_dstep"))
    c = F.col("command")
    p = F.col("_present")
    na = F.lit("na")
    language = (
        F.when(c == "/start", F.when(p, F.col("_lang_before")).otherwise(start_language(F.col("language_code"))))
        .when(~p, na)
        .when(c == "/lang", F.col("_lang_now"))
        .otherwise(F.col("_lang_before"))
    )
    status = (
        F.when(c == "/start", F.when(p, "repeat").otherwise("new"))
        .when(c == "/sub", F.when(p, F.col("_sub_now")).otherwise(na))
        .when(c == "/edit", F.when(p, F.coalesce(F.col("_edit"), na)).otherwise(na))
        .when((c == "/list") & (pairs_before == 0), "empty")
        .when((c == "/alert") & (deals_before == 0), "empty")
        .otherwise(F.lit(None).cast("string"))
    )
    return out.select("seq", F.col("uid").alias("user_id"), "command", language.alias("language"),
                      status.alias("status"))
