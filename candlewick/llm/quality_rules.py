"""Text quality rules whose cut-offs come with a guarantee.

Fixed limits catch short and repetitive texts.  Further rules measure symbols,
repeated lines and words, capitals and word length.  Their cut-offs are tightened
together, language by language, for as long as an exact binomial bound on texts
labelled as good still promises that few good texts are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"
WORD_MARK = r"[^\x20\x09-\x0D]"
GRID = 1000  # steps of a score from 0 to 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more in the array."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("h"), i.alias("i")))

    def repeats(ordered: Column) -> Column:
        same = lambda w, k: (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"])
        places = F.array_sort(F.transform(F.filter(ordered, same), lambda w: w["i"]))
        # Windows in order of place; each adds the words the one before it didn't cover.
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]

    return bound(F.sort_array(windows), repeats).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row of ``docs``; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = bound(F.array_remove(F.split(text, BLANKS), ""), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    lines = bound(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_MARK)),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    return docs.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"), words.alias("w"), lines.alias("l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    ).select("doc_id", "stratum", "w.*", "l.*", "n_symbols", "n_capitals")


def rule_scores() -> dict[str, Column]:
    """Each rule as a score from 0 (fine) to 1 (worst)."""
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0)))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "word_length": F.least(F.lit(1.0), F.abs(F.coalesce(F.try_divide(F.col("word_chars").cast("double"), F.col("n_words")), F.lit(5.0)) - 5) / 20),
    }


def allowed_rejections(n: Column, rate: float, risk: Column) -> Column:
    """The most rejections among ``n`` good texts that still prove a rejection rate under ``rate``.

    The largest k with P(Binomial(n, rate) <= k) <= ``risk``; -1 if even none
    rejected proves nothing.  This is the exact one-sided (Clopper-Pearson) bound.
    """
    step = F.log(F.lit(rate / (1 - rate)))
    start = F.struct(F.lit(0.0).alias("sum"), (n * F.log(F.lit(1 - rate))).alias("log"), F.lit(-1).cast("long").alias("k"))

    def add(a: Column, k: Column) -> Column:
        total = a["sum"] + F.exp(a["log"])
        return F.struct(total.alias("sum"), (a["log"] + F.log(F.greatest(n - k, F.lit(1)) / (k + 1)) + step).alias("log"), F.when(total <= risk, k).otherwise(a["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate)), start, add)["k"]


def rule_steps() -> dict[str, Column]:
    """The scores in whole steps, which cut-offs are counted in."""
    return {rule: F.ceil(score * GRID).cast("int") for rule, score in rule_scores().items()}


def cutoffs(measures: DataFrame, labels: DataFrame, rate: float = 0.01, risk: float = 0.05) -> DataFrame:
    """``(stratum, limits)``: for each rule, by its place, the step above which a text is rejected.

    With probability ``1 - risk`` over the labelled rows, all rules together
    reject at most a share ``rate`` of the good texts of every stratum.

    All texts not labelled as good set the order of the cut-offs: at each level
    every rule rejects the same number of them, from none upwards.  The good
    texts then test the levels in this order up to the first that fails.  As they
    had no part in the order, the levels need no correction for their number
    (fixed-sequence testing), and the risk is divided by the strata only.  A
    stratum with too few good labels to prove anything rejects nothing.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().withColumn("good", F.lit(1))
    profiles = stored(
        measures.join(good, "doc_id", "left").groupBy("stratum", F.array(*rule_steps().values()).alias("profile"))
        .agg(F.count("good").alias("good"), (F.count("*") - F.count("good")).alias("other")),
        "profiles",
    )
    steps = profiles.select("*", F.posexplode("profile").alias("rule", "step"))
    downwards = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    # The level at which a rule begins to reject a step: how many other texts reach it.
    levels = stored(steps.groupBy("stratum", "rule", "step").agg(F.sum("other").alias("n")).select("stratum", "rule", "step", F.sum("n").over(downwards).alias("level")), "levels")
    first = steps.where("good > 0 AND step > 0").join(levels, ["stratum", "rule", "step"]).groupBy("stratum", "profile").agg(F.min("level").alias("level"), F.first("good").alias("n"))
    rejected = first.groupBy("stratum", "level").agg(F.sum("n").alias("n")).select("stratum", "level", F.sum("n").over(Window.partitionBy("stratum").orderBy("level")).alias("rejected"))
    sizes = stored(profiles.groupBy("stratum").agg(F.sum("good").alias("good"), F.sum("other").alias("other")).where("good > 0"), "holdout")
    allowed = sizes.withColumn("most", allowed_rejections(F.col("good"), rate, F.lit(risk / max(1, sizes.count()))))
    failed = F.coalesce(F.min(F.when(F.col("rejected") > F.col("most"), F.col("level"))), F.col("other"))
    stops = allowed.join(rejected, "stratum", "left").groupBy("stratum", "most", "other").agg(failed.alias("failed")).select("stratum", F.when(F.col("most") >= 0, F.col("failed")).otherwise(0).alias("failed"))
    limits = levels.join(stops, "stratum").groupBy("stratum", "rule").agg(F.coalesce(F.max(F.when(F.col("level") >= F.col("failed"), F.col("step"))), F.lit(0)).alias("limit"))
    return limits.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "limit"))).alias("limits"))


def judge(docs: DataFrame, labels: DataFrame, rate: float = 0.01, risk: float = 0.05) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the rules it ``broke``.

    Fixed limits: at least 50 words, at most half of them in repeated windows.
    A null language is a stratum of its own, and a stratum without labels keeps
    what the fixed limits keep.
    """
    measures = stored(measure(docs), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broke = F.array_compact(F.array(*[F.when(step > F.element_at("limits", F.lit(i)), F.lit(rule)) for i, (rule, step) in enumerate(rule_steps().items())]))
    broke = F.coalesce(F.when(F.col("limits").isNotNull(), broke), F.array().cast("array<string>"))
    return measures.join(F.broadcast(cutoffs(measures, labels, rate, risk)), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size(broke) == 0)).alias("kept"), broke.alias("broke"),
    )
