"""Chat-bot jobs over the whole message log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, commands, replies
from ..operators.sequence import order_range
from ..settings import DEFAULT, Params, new_run_dir
from ..sources import sinks
from . import inputs


def message_scan(spark: SparkSession, base: str) -> DataFrame:
    """Commands of the log, one per update; updates without a message go to quarantine."""
    kept, rejected = commands.message_scan(inputs.table(spark, base, "messages"))
    sinks.write_parquet(rejected, new_run_dir(spark, "messages-quarantine"))
    return kept


def parse_commands(spark: SparkSession, base: str) -> DataFrame:
    return inputs.parsed_commands(spark, base).select("seq", "user_id", "command", "code")


def user_language(spark: SparkSession, base: str) -> DataFrame:
    return commands.user_language(inputs.parsed_commands(spark, base), inputs.users(spark, base))


def register_users(spark: SparkSession, base: str) -> DataFrame:
    """Results per /start; the new users are appended, unsubscribed, to a copy of the user table."""
    users = inputs.users(spark, base)
    results, newcomers = commands.register_users(inputs.parsed_commands(spark, base), users)
    out = new_run_dir(spark, "users")
    sinks.write_parquet(users.select("user_id", "display_language", "is_subscribed"), out)
    sinks.write_parquet(newcomers, out, mode="append")
    return results


def toggle_subscriptions(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return commands.toggle_subscriptions(inputs.parsed_commands(spark, base), inputs.users(spark, base),
                                         params)


def toggle_languages(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return commands.toggle_languages(inputs.parsed_commands(spark, base), inputs.users(spark, base),
                                     params)


def toggle_watchlists(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    return commands.toggle_watchlists(
        inputs.parsed_commands(spark, base), inputs.users(spark, base),
        inputs.table(spark, base, "watchlists"), inputs.table(spark, base, "products"), params,
    ).select("seq", "user_id", "code", "language", "status", "valid")


def remove_users(spark: SparkSession, base: str) -> DataFrame:
    """Results per /bye; the leavers and their watch rows are removed in new table versions."""
    users = inputs.users(spark, base)
    watchlists = inputs.table(spark, base, "watchlists")
    cmds = inputs.parsed_commands(spark, base)
    leavers = cmds.where(F.col("command") == "/bye").select(F.col("uid").alias("user_id")).distinct()
    out = new_run_dir(spark, "leavers")
    sinks.write_parquet(users.join(leavers, "user_id", "left_anti"), f"{out}/chat_users")
    sinks.write_parquet(watchlists.join(leavers, "user_id", "left_anti"), f"{out}/watchlists")
    return commands.remove_users(cmds, users)


def replay_user_state(spark: SparkSession, base: str) -> DataFrame:
    """The user table after the whole log, written as a new version and read back."""
    state = commands.replay_user_state(inputs.parsed_commands(spark, base), inputs.users(spark, base))
    out = new_run_dir(spark, "users-state")
    sinks.write_parquet(state, out)
    return spark.read.parquet(out)


def replay_watchlist_state(spark: SparkSession, base: str) -> DataFrame:
    """Watch pairs after the whole log, written as a new version and read back."""
    state = commands.replay_watchlist_state(
        inputs.parsed_commands(spark, base), inputs.users(spark, base),
        inputs.table(spark, base, "watchlists"), inputs.table(spark, base, "products"),
    )
    out = new_run_dir(spark, "watchlists-state")
    sinks.write_parquet(state, out)
    return spark.read.parquet(out)


def replay_command_results(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    """One result per command of the whole log, each answered against the state the
    sender's earlier commands left: registrations, toggles, watch edits and leaving
    as the bot applies them one at a time."""
    return commands.replay_command_results(
        inputs.parsed_commands(spark, base), inputs.users(spark, base),
        inputs.table(spark, base, "watchlists"), inputs.table(spark, base, "products"),
        inputs.stored_deals(spark, base, params), params,
    )


def command_results(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    """Per command: (seq, user_id, command, language, status, first_name, code).

    Stateful commands take their own results; the others the sender's language,
    with status 'empty' for /list and /alert when the user has nothing to show.
    """
    cmds = inputs.parsed_commands(spark, base)
    users = inputs.users(spark, base)
    watchlists = inputs.table(spark, base, "watchlists")
    products = inputs.table(spark, base, "products")
    extra = cmds.select("seq", "command", "first_name", "code")
    seqs = order_range(cmds, "seq")
    reg, _ = commands.register_users(cmds, users)
    sub = commands.toggle_subscriptions(cmds, users, params, bounds=seqs)
    lang = commands.toggle_languages(cmds, users, params, bounds=seqs).withColumn(
        "status", F.lit(None).cast("string"))
    edit = commands.toggle_watchlists(cmds, users, watchlists, products, params, bounds=seqs).select(
        "seq", "user_id", "language", "status")
    bye = commands.remove_users(cmds, users).withColumn("status", F.lit(None).cast("string"))
    stateful = ["/start", "/sub", "/lang", "/edit", "/bye"]
    watching = watchlists.select("user_id").distinct().withColumn("_w", F.lit(True))
    alerting = alerts.user_alerts(users, watchlists, inputs.stored_deals(spark, base, params),
                                  products).select("user_id").distinct().withColumn("_a", F.lit(True))
    plain = commands.user_language(cmds.where(~F.col("command").isin(*stateful)), users).join(
        extra.select("seq", "command"), "seq").join(watching, "user_id", "left").join(
        alerting, "user_id", "left")
    plain = plain.select(
        "seq", "user_id", "language",
        F.when((F.col("command") == "/list") & F.col("_w").isNull(), "empty")
        .when((F.col("command") == "/alert") & F.col("_a").isNull(), "empty")
        .otherwise(F.lit(None).cast("string")).alias("status"),
    )
    parts = [reg.select("seq", "user_id", "language", "status"), sub.select("seq", "user_id", "language", "status"),
             lang.select("seq", "user_id", "language", "status"), edit,
             bye.select("seq", "user_id", "language", "status"), plain]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(extra, "seq")


def command_replies(spark: SparkSession, base: str, today: date | None = None, params: Params = DEFAULT) -> DataFrame:
    """Reply text for every command of the log, answered as on one day from the stored users and watchlists."""
    day = inputs.bot_date(spark, base, today, params)
    watched = commands.watch_pairs(inputs.table(spark, base, "watchlists")).groupBy(F.col("uid").alias("user_id")).agg(
        F.collect_list("sku").alias("skus"))
    answers = command_results(spark, base, params).join(watched, "user_id", "left").withColumn("day", F.lit(day))
    answers = sinks.stage(answers, new_run_dir(spark, "answers"))
    deals = sinks.stage(inputs.stored_deals(spark, base, params), new_run_dir(spark, "deals"))
    return replies.reply_texts(answers, inputs.table(spark, base, "reply_templates"), inputs.table(spark, base, "products"),
                               deals, params).select("seq", "user_id", "command", "language", "status", F.col("text").alias("reply"))


def item_summary(spark: SparkSession, base: str, params: Params = DEFAULT) -> DataFrame:
    plots = inputs.parsed_commands(spark, base).where(F.col("command") == "/plot")
    return alerts.item_summary(plots, inputs.users(spark, base), inputs.table(spark, base, "products"),
                               inputs.stored_deals(spark, base, params))


def watchlist_view(spark: SparkSession, base: str) -> DataFrame:
    return alerts.watchlist_view(inputs.table(spark, base, "watchlists"),
                                 inputs.table(spark, base, "products"), inputs.users(spark, base))


def forget_leavers(spark: SparkSession, base: str) -> DataFrame:
    """Erase what people wrote before they left; the remaining log is a new version beside the one read."""
    messages = inputs.table(spark, base, "messages")
    goodbyes = sinks.stage(commands.last_goodbyes(messages), new_run_dir(spark, "goodbyes"))
    kept = sinks.stage(commands.forget_leavers(messages, goodbyes), new_run_dir(spark, "messages"))
    return kept.select("update_id", "received_at", F.col("message.from.id").alias("user_id"), F.col("message.text").alias("text"))
