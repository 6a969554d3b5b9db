"""Word counts for word clouds: tokens, plural merging, two-word collocations, top terms per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheenlab.functions.text import STOP_WORDS, token_rows, word_tokens
from sheenlab.session import checkpointed


def token_counts(texts: DataFrame, text_column: str = "review_text", keys: list[str] | None = None,
                 stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Tokens per (keys, term) over all texts, stop words dropped."""
    keys = keys or []
    tokens = token_rows(texts, text_column, keys, stop_words)
    return tokens.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def singular_key(term: Column) -> Column:
    """A token ending in 's' but not 'ss' keyed by its form without the 's'; any other token by itself."""
    return F.when(term.endswith("s") & ~term.endswith("ss"), term.substr(F.lit(1), F.length(term) - 1)).otherwise(term)


def merged_token_counts(texts: DataFrame, text_column: str = "review_text", keys: list[str] | None = None,
                        stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Token counts with each plural folded into its singular when the singular occurs (within the keys).

    Only a word and the word plus 's' share a singular key, so one aggregation
    keyed by (keys, singular key) both counts and merges: if the singular
    itself occurs the group becomes the singular, otherwise the group holds
    just the plural and keeps it.  One shuffle, partial counts map-side.
    """
    keys = keys or []
    tokens = token_rows(texts, text_column, keys, stop_words).withColumn("_key", singular_key(F.col("term")))
    groups = tokens.groupBy(*keys, "_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("term") == F.col("_key")).alias("_has_singular"),
        F.max("term").alias("_any"),
    )
    return groups.select(
        *keys, F.when(F.col("_has_singular"), F.col("_key")).otherwise(F.col("_any")).alias("term"), "n"
    )


def plural_map(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys, term, base) for tokens ending in 's' but not 'ss' whose form without the 's' also occurs."""
    keys = keys or []
    term = F.col("term")
    candidates = counts.where(term.endswith("s") & ~term.endswith("ss")).select(
        *keys, "term", singular_key(term).alias("base")
    )
    present = counts.select(*keys, F.col("term").alias("base"))
    return candidates.join(present, [*keys, "base"], "left_semi")


def merge_plurals(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fold each plural's count into its singular when the singular occurs (within the same keys)."""
    keys = keys or []
    keyed = counts.withColumn("_key", singular_key(F.col("term")))
    groups = keyed.groupBy(*keys, "_key").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.max(F.col("term") == F.col("_key")).alias("_has_singular"),
        F.max("term").alias("_any"),
    )
    return groups.select(
        *keys, F.when(F.col("_has_singular"), F.col("_key")).otherwise(F.col("_any")).alias("term"), "n"
    )


def top_terms(counts: DataFrame, group: str, n: int = 20) -> DataFrame:
    """Ranks 1..n of terms per group by count descending, then term ascending."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def _ll(k: Column, n: Column, x: Column) -> Column:
    """Dunning's log-likelihood term ``k ln(max(x, 1e-10)) + (n - k) ln(max(1 - x, 1e-10))``."""
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))


def collocation_score(k: Column, ca: Column, cb: Column, total: Column) -> Column:
    """Log-likelihood ratio of a word pair (Dunning, 1993); 0 when a word fills the whole corpus."""
    p = F.try_divide(cb, total)
    p1 = F.try_divide(k, ca)
    p2 = F.try_divide(cb - k, total - ca)
    score = -2 * (_ll(k, ca, p) + _ll(cb - k, total - ca, p) - _ll(k, ca, p1) - _ll(cb - k, total - ca, p2))
    return F.when((total > ca) & (total > cb), score).otherwise(F.lit(0.0))


def followed_counts(texts: DataFrame, text_column: str = "review_text") -> DataFrame:
    """How often word ``a`` is followed by word ``b`` (null at the end of a text): columns ``a, b, n``.  Stop words count."""
    words = texts.select(word_tokens(text_column, None).alias("t"))
    pairs = F.zip_with("t", F.slice("t", 2, F.size("t")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return words.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))


def cloud_terms(texts: DataFrame, text_column: str = "review_text", threshold: float = 30.0, k: int = 200,
                stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """The top ``k`` word-cloud terms with weights, two-word collocations included.

    Texts are read and tokenised once, to counts of adjacent words, which also add
    up to the counts of single words; stop words drop out after that.  Pair words are mapped to their merged
    singular; a pair whose score exceeds ``threshold`` (computed from the
    original counts) becomes a term with the pair count, which is subtracted
    from both words.
    """
    followed = checkpointed(followed_counts(texts, text_column)).where(~F.col("a").isin(*stop_words))
    raw = followed.groupBy(F.col("a").alias("term")).agg(F.sum("n").alias("n"))
    singular = plural_map(raw)
    counts = merge_plurals(raw)
    total = counts.agg(F.sum("n")).first()[0] or 0
    std_a = singular.select(F.col("term").alias("a"), F.col("base").alias("sa"))
    std_b = singular.select(F.col("term").alias("b"), F.col("base").alias("sb"))
    # Map words to their singulars on the distinct pairs only, and add up pairs that become equal.
    raw_pairs = followed.where(F.col("b").isNotNull() & ~F.col("b").isin(*stop_words)).withColumnRenamed("n", "k")
    pair_counts = (
        raw_pairs.join(std_a, "a", "left")
        .join(std_b, "b", "left")
        .groupBy(F.coalesce("sa", "a").alias("a"), F.coalesce("sb", "b").alias("b"))
        .agg(F.sum("k").alias("k"))
    )
    ca = counts.select(F.col("term").alias("a"), F.col("n").alias("ca"))
    cb = counts.select(F.col("term").alias("b"), F.col("n").alias("cb"))
    scored = pair_counts.join(ca, "a").join(cb, "b").withColumn(
        "score",
        collocation_score(
            F.col("k").cast("double"), F.col("ca").cast("double"), F.col("cb").cast("double"), F.lit(float(total))
        ),
    )
    colloc = scored.where(F.col("score") > threshold).select("a", "b", "k")
    used = colloc.select(F.col("a").alias("term"), "k").unionAll(colloc.select(F.col("b").alias("term"), "k"))
    discount = used.groupBy("term").agg(F.sum("k").alias("d"))
    unigrams = counts.join(discount, "term", "left").select(
        "term", (F.col("n") - F.coalesce("d", F.lit(0))).cast("bigint").alias("n")
    )
    bigrams = colloc.select(F.concat_ws(" ", "a", "b").alias("term"), F.col("k").cast("bigint").alias("n"))
    top = unigrams.unionByName(bigrams).where(F.col("n") > 0).orderBy(F.col("n").desc(), F.col("term")).limit(k)
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy()))
