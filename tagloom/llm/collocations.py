"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

`phrase_counts` counts phrases with one FM-index per shard. Only the frequent phrases are then scored and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.blocks import BLOCK_BYTES
from tagloom.llm.phrase_counts import count_phrases
from tagloom.llm.words import text_column
from tagloom.plans.joins import look_up, salted_look_up
from tagloom.plans.running import running_totals
from tagloom.plans.storage import stored

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur `a` >= `min_count` times in a `lang` with `n` total words.

    Texts are lowercased (A-Z only) and segmented at punctuation and line breaks. Each split of a phrase into two parts
    with counts `l` and `r` scores floor(1000 * a * n / (l * r)), computed exactly. The lowest-scoring split is used,
    with ties going to the first. A phrase is excluded if it occurs only within a single longer phrase of up to
    `max_words` words.

    A null `lang` defaults to `und`. Null and empty texts contribute no words, and duplicate rows are each counted.
    Each text, however long, is held in memory by a single task. Other columns are ignored, and empty input returns
    an empty result.
    """
    lang = F.coalesce(text_column("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select("doc_id", lang.alias("lang"), text_column().alias("text"))
    counts = stored(count_phrases(texts, min_count, max_words, shard_bytes))
    n_words = F.size(F.split("phrase", " "))
    phrases = counts.filter(
        (n_words > 1) & ~(F.col("is_bound") & (n_words < max_words))
    )
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for count_col, word_offset in (("l", F.col("cut")), ("r", F.col("cut") - n_words)):
        join_key = F.struct(
            "lang",
            F.call_function(
                "substring_index", F.col("phrase"), F.lit(" "), word_offset
            ),
        )
        part_counts = counts.select(
            F.struct("lang", "phrase").alias("part"), F.col("a").alias(count_col)
        )
        splits = salted_look_up(splits, join_key, part_counts)
    splits = look_up(
        splits,
        "lang",
        counts.filter(F.col("phrase") == "").select("lang", F.col("a").alias("n")),
    )
    min_score_split = F.min(
        F.struct(association_score().alias("score"), "cut", "l", "r")
    ).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(min_score_split)
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def association_score() -> Column:
    """Compute floor(1000 * a * n / (l * r)) from columns a, n, l and r, using decimals to avoid 64-bit overflow."""
    a, n, left, right = (F.col(name).cast("decimal(19, 0)") for name in "anlr")
    return F.call_function("div", SCORE_SCALE * a * n, left * right)


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per `lang` with their `rank`, by descending score and count, then UTF-8 byte order.

    Ranks are computed over sorted range partitions, so no task has to hold all phrases of a language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return running_totals(
        stored(collocations), ["lang"], order, {"rank": F.lit(1)}
    ).filter(F.col("rank") <= top_n)
