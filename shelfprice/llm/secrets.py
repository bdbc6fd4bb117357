"""Search for leaked keys and tokens, with a random forest that removes false findings.

Candidates are long runs of letters and digits, and whatever is assigned to a name like
"password" or "api_key". People's verdicts on earlier findings train a
forest on how a candidate looks, how much of it is dictionary words, the path of its document
and the words around it. Everything is built from Spark SQL functions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.common import staged

RUN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"
CODE = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]){RUN}"  # with a digit, so not made of words only
KEY_NAME = "(?i:pass|pwd|secret|token|key|credential|auth)[A-Za-z0-9_-]{0,20}"
# The short lookbehinds come first, as they rule out most places at little cost.
ASSIGNED = (
    r"""(?<=[:=>\s"'`])(?<=[:=]>?\s{0,3}["'`]?)(?![:=>])"""
    rf"""(?<={KEY_NAME}["'`]?\s{{0,3}}[:=]{{1,2}}>?\s{{0,3}}["'`]?)"""
    r"""(?:(?<=["'`])[^\s"'`]{4,}+|[^\s"'`,;&<>(){}\[\]]{4,}+)""")
CANDIDATE = rf"{ASSIGNED}|(?<![A-Za-z0-9+/_-])(?=[+/_-]*+[A-Za-z0-9]){RUN}"
CHANGES = "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
WORD = "[A-Z]?[a-z]{3,}|[A-Z]{4,}"
NEARBY = 80  # characters on each side in which neighbouring words are looked for
RARE = 1e-6  # a dictionary word makes up at least this share of all words, so there are at most a million
MOST_VERDICTS = 200_000  # the forest learns from about this many verdicts at most
MOST_WORDS = 2**14  # the most common neighbouring words and path parts, of which the forest sees
TELLING_WORDS = 64  # those that differ most between secrets and other findings
NUMBERS = ["length", "changes", "distinct", "dictionary"]


def dictionary(documents: DataFrame) -> DataFrame:
    """(word): the lower-case words that are common in the texts outside of long runs with digits."""
    prose = F.regexp_replace("text", CODE, " ")
    words = documents.select(F.explode_outer(F.regexp_extract_all(prose, F.lit(WORD), F.lit(0))).alias("word"))
    counts = staged(words.where("word is not null").groupBy(F.lower("word").alias("word")).count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= RARE * total).select("word")


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """All candidates in whole texts with what the forest looks at.

    `documents` has doc_id, text and the column named by `path`; other columns are ignored. Returns
    doc_id, start (in characters), value, near (words around it and parts of the path) and NUMBERS.
    Null and empty texts have no candidates, and repeated rows repeat theirs.
    """
    docs = documents.select("doc_id", F.col(path).cast("string").alias("path"), "text")
    found = (
        docs.withColumn("row", F.monotonically_increasing_id())
        .withColumn("between", F.split("text", CANDIDATE, -1))
        .withColumn("values", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
        .select("doc_id", "path", "row", F.explode_outer(F.expr(f"""transform(values, (value, i) -> struct(
            i as at, value, length(between[i]) as gap,
            right(right(coalesce(get(values, i - 1), ''), {NEARBY}) || right(between[i], {NEARBY}), {NEARBY}) as before,
            left(left(between[i + 1], {NEARBY}) || left(coalesce(get(values, i + 1), ''), {NEARBY}), {NEARBY}) as after))""")).alias("c"))
        .where("c is not null").select("doc_id", "path", "row", "c.*")
    )
    found = staged(found, "secret-candidates")
    parts = found.select("row", "at", F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("word"))
    known = (
        parts.withColumn("word", F.lower("word")).join(dictionary(docs), "word")
        .groupBy("row", "at").agg(F.sum(F.length("word")).alias("known"))
    )
    so_far = Window.partitionBy("row").orderBy("at")
    words = lambda side: F.filter(F.split(F.lower(side), r"[^\p{L}]+"), lambda word: word != "")
    tagged = lambda tag, items: F.transform(items, lambda item: F.concat(F.lit(tag), item))
    described = (
        found.join(known, ["row", "at"], "left")
        .withColumn("length", F.length("value"))
        .withColumn("start", F.sum(F.col("gap") + F.col("length")).over(so_far) - F.col("length"))
        .withColumn("changes", F.regexp_count("value", F.lit(CHANGES)) / F.col("length"))
        .withColumn("distinct", F.size(F.array_distinct(F.split("value", ""))))
        .withColumn("dictionary", F.coalesce("known", F.lit(0)) / F.col("length"))
        .withColumn("near", F.concat(
            tagged("before ", F.slice(F.reverse(words("before")), 1, 3)), tagged("after ", F.slice(words("after"), 1, 3)),
            tagged("path ", F.split(F.coalesce("path", F.lit("")), r"[/\\.]+"))))
    )
    return staged(described.select("doc_id", "start", "value", "near", *NUMBERS), "described-candidates")


def fit(found: DataFrame, verdicts: DataFrame) -> PipelineModel | None:
    """A forest trained on `verdicts` (doc_id, start, is_secret) about candidates.

    If verdicts on one candidate differ, it is a secret. Without verdicts of both kinds there is
    nothing to learn, and the result is None.
    """
    agreed = verdicts.groupBy("doc_id", "start").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
    labelled = staged(found.join(staged(agreed.where("label is not null"), "verdicts"), ["doc_id", "start"]), "labelled-candidates")
    count, kinds = labelled.agg(F.count("*"), F.count_distinct("label")).first()
    if kinds < 2:
        return None
    share = min(1.0, MOST_VERDICTS / count)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1_000_000)) < share * 1_000_000)
    return Pipeline(stages=[
        CountVectorizer(vocabSize=MOST_WORDS, binary=True, inputCol="near", outputCol="all_near"),
        UnivariateFeatureSelector(featuresCol="all_near", labelCol="label", outputCol="near_features")
        .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TELLING_WORDS),
        VectorAssembler(inputCols=[*NUMBERS, "near_features"], outputCol="features"),
        RandomForestClassifier(numTrees=50, maxDepth=8, seed=1),
    ]).fit(sample)


def judge(found: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """Each candidate's doc_id, start, length, value, score (0 to 1) and is_secret.

    Without a forest no finding is removed, and the score is null.
    """
    if forest is None:
        scored = found.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "length", "value", "score", F.coalesce(F.col("score") >= 0.5, F.lit(True)).alias("is_secret"))
