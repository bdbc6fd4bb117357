"""Quality rules for documents, with cutoffs that limit how many good ones they reject.

Each rule rejects documents whose share of something (signs, repeated words and so on) is
above a cutoff. A cutoff is only used if labelled good documents prove it safe: an exact
binomial bound on its false rejections must hold separately for every language with enough
labels. All other languages share cutoffs, for which the bound must hold on the languages with
the fewest labels taken together. Of the safe cutoffs the strictest applies; a rule without
one rejects nothing.

Everything is built from Spark SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import staged, table

SPACES = r"[ \t-\r]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_REJECTIONS = 0.05  # at most this share of a language's good documents, over all rules
RISK = 0.05  # probability that any of the guarantees fails

# Shares of a text without words are null: Spark may compute a share that several cutoffs use for every document,
# also for those that the base rules reject anyway.
RULES = {
    "signs": "try_divide(n_symbols, word_chars)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
}
CUTOFFS = [round(0.9 * 0.8**k, 4) for k in range(20)]  # tried for every rule, from lenient to strict


def measured(documents: DataFrame) -> DataFrame:
    """Add counts over the whole `text`, all 0 for a null: n_words, word_chars, n_symbols,
    n_exclamations, n_dup_lines and n_repeat_words (words inside three-word windows that occur
    at least twice in the text).

    Each window is a number: its hash rounded down to a multiple of the number of words, plus
    its place. Sorted, equal windows are neighbours, which then are compared word by word.
    """
    start_of = "cast(p % n_words as int)"
    same = " and ".join(f"_words[{start_of} + {k}] = _words[cast(q % n_words as int) + {k}]" for k in range(3))
    repeats = lambda other: f"""exists(array(get(_windows, {other})), q -> p div n_words = q div n_words and {same})"""
    return (
        documents
        .withColumn("_words", F.filter(F.split(F.coalesce("text", F.lit("")), SPACES), lambda w: w != ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_letters", F.array_join("_words", ""))
        .withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
        .withColumn("_windows", F.expr("""sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
            (shiftrightunsigned(xxhash64(w, _words[i + 1], _words[i + 2]), 2) div n_words) * n_words + i))"""))
        .withColumn("_repeated", F.expr(f"""array_sort(transform(
            filter(_windows, (p, i) -> {repeats("i - 1")} or {repeats("i + 1")}), p -> p % n_words))"""))
        .withColumn("word_chars", F.length("_letters").cast("long"))
        .withColumn("n_symbols", F.col("word_chars") - F.length(F.regexp_replace("_letters", "[#*$%&|<>]+", "")))
        .withColumn("n_exclamations", F.col("word_chars") - F.length(F.regexp_replace("_letters", "!+", "")))
        .withColumn("n_dup_lines", F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long"))
        .withColumn("n_repeat_words", F.expr("""aggregate(_repeated, struct(0L as n, 0L as reached), (a, i) ->
            struct(a.n + i + 3 - greatest(i, a.reached) as n, i + 3 as reached), a -> a.n)"""))
        .drop("_words", "_letters", "_lines", "_windows", "_repeated")
    )


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def safe_cutoffs(counts: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                 risk: float = RISK) -> dict[str | None, dict[str, float]]:
    """The strictest safe cutoff of each rule by language; those under None are for all other languages.

    `counts` is a measured table with doc_id and lang, `labels` has doc_id and quality (1: good).
    A cutoff is safe if, were the true share of good documents above it as large as allowed, as
    few as were seen would have a probability of at most `risk`, divided by the rules and groups of
    languages. The cutoffs of a rule need no further division: they are tested from lenient to
    strict up to the first that fails, and as stricter ones reject more, all after it fail too.

    A language has cutoffs of its own if its labels could prove one safe. The others are taken
    together, with the next larger languages as long as their labels are too few for a proof. As the proof
    says little about each of them, a shared cutoff does not hold for a language whose documents, labelled
    or not, are above it far more often than those of the others.
    """
    good = counts.where(~base_failed()).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    above = [F.count_if(F.expr(rule) > cutoff).alias(f"{name}_{i}") for name, rule in RULES.items() for i, cutoff in enumerate(CUTOFFS)]
    seen = staged(good.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(F.count("*").alias("n"), *above), "label-counts")
    share = false_rejections / len(RULES)
    enough = lambda n, groups: (1 - share) ** n <= risk / len(RULES) / groups
    sizes = sorted(((row["n"], row["lang"]) for row in seen.select("n", "lang").collect()), reverse=True)  # a row per language
    own = [lang for i, (n, lang) in enumerate(sizes) if enough(n, i + 2)]
    groups = len(own) + 1
    together, total = [], 0
    for n, lang in reversed(sizes):
        if lang in own and enough(total, groups):
            break
        together.append(lang)
        total += n
    grouped = seen.where(F.col("lang").isin(own)).unionByName(
        seen.where(F.col("lang").isin(together)).withColumn("lang", F.lit(None).cast("string")))
    tried = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{name}_{i}").alias("k"))
        for name in RULES for i, cutoff in enumerate(CUTOFFS)]))
    # The binomial probability of at most k of n: with each term, the sum so far is kept relative to it.
    tail = F.expr(f"""aggregate(sequence(0L, k), struct(0D as log_term, 0D as total), (a, j) -> if(j = 0,
        struct(n * ln(1 - {share}D) as log_term, 1D as total),
        struct(a.log_term + ln((n - j + 1) / j * {share / (1 - share)}D) as log_term,
               a.total / ((n - j + 1) / j * {share / (1 - share)}D) + 1 as total)), a -> a.total * exp(a.log_term))""")
    safe = (
        grouped.select("lang", "n", tried.alias("t")).groupBy("lang", "t.rule", "t.cutoff")
        .agg(F.sum("n").alias("n"), F.sum("t.k").alias("k"))
        .where(F.col("k") < share * F.col("n")).where(tail <= risk / len(RULES) / groups)
        .groupBy("lang", "rule").agg(F.min("cutoff").alias("cutoff"))
    )
    cutoffs: dict[str | None, dict[str, float]] = {lang: {} for lang in own}
    for row in safe.collect():  # at most one row per language and rule
        cutoffs.setdefault(row["lang"], {})[row["rule"]] = row["cutoff"]
    shared = cutoffs.get(None)
    if not shared:
        return cutoffs
    language = F.coalesce("lang", F.lit(""))
    above = counts.where(~base_failed() & ~language.isin(own)).groupBy(language.alias("lang")).agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(RULES[rule]) > cutoff).alias(rule) for rule, cutoff in shared.items()]).collect()
    for row in above:  # a row per language
        fits = {}
        for rule, cutoff in shared.items():
            others = sum(r[rule] for r in above) - row[rule]
            expected = row["n"] * (false_rejections + 2 * others / max(sum(r["n"] for r in above) - row["n"], 1))
            if row[rule] <= expected + 4 * expected**0.5 + 3:
                fits[rule] = cutoff
        if fits != shared:
            cutoffs[row["lang"]] = fits
    return cutoffs


def rejected(cutoffs: dict[str | None, dict[str, float]]) -> Column:
    """Whether a measured document fails the base rules or exceeds a cutoff of its language."""
    failed = base_failed()
    language = F.coalesce("lang", F.lit(""))
    own = sorted(lang for lang in cutoffs if lang is not None)
    for lang, of in cutoffs.items():
        applies = ~language.isin(own) if lang is None else language == lang
        beyond = [F.expr(RULES[rule]) > cutoff for rule, cutoff in sorted(of.items())]
        for exceeds in beyond:
            failed = failed | (applies & exceeds)
    return failed


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts and verdict.

    `documents` has doc_id, text and lang, `labels` doc_id and quality; other columns are ignored.
    Returns doc_id, the counts of `measured`, base_failed and kept. Null and empty texts have no
    words and are rejected; repeated rows are judged alike; without labels only the base rules hold.
    """
    counts = staged(measured(documents.select("doc_id", "lang", "text")).drop("text"), "document-counts")
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~rejected(safe_cutoffs(counts, labels)))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`documents` without those that the rules reject; the columns stay as they are."""
    whole = documents.select(F.struct("*").alias("row"), "doc_id", "lang", "text")
    judged = staged(measured(whole).drop("text"), "measured-documents")
    return judged.where(~rejected(safe_cutoffs(judged, labels))).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents of a tables folder."""
    return judge(table(spark, folder, "documents"), table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
