"""Word-cloud jobs: mart word counts, weighted cloud terms with collocations, top words per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.operators.terms import cloud_terms, merged_token_counts, top_terms
from sheenlab.functions.text import STOP_WORDS
from sheenlab.plans.reviews import _TRUSTED_REVIEWS_SQL, skincare_mart, trusted_reviews
from sheenlab.sources.tables import read_input


def review_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the Skincare mart, plurals merged into singulars that occur."""
    return merged_token_counts(skincare_mart(spark, tables_dir))


def word_cloud_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 weighted word-cloud terms of the Skincare mart, collocations included."""
    return cloud_terms(skincare_mart(spark, tables_dir))


def top_terms_per_category(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most frequent words of trusted reviews in each primary category."""
    pairs = (
        read_input(spark, tables_dir, "product_info")
        .select("product_id", "primary_category")
        .where(F.col("product_id").isNotNull() & F.col("primary_category").isNotNull())
        .distinct()
    )
    reviews = trusted_reviews(spark, tables_dir).select("product_id", "review_text").join(pairs, "product_id")
    counts = merged_token_counts(reviews, keys=["primary_category"])
    return top_terms(counts, "primary_category", n).select("primary_category", "rank", "term", "n")


# DuckDB SQL over the raw tables (registered as views) stating the same results.
_STOP_WORDS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)


def _tokens_sql(source: str, keys: str) -> str:
    return f"""
    SELECT {keys} CASE WHEN t LIKE '%''s' THEN t[:-3] ELSE t END AS term
    FROM (SELECT {keys} lower(unnest(regexp_extract_all(review_text, '[\\p{{L}}\\p{{N}}_][\\p{{L}}\\p{{N}}_'']*'))) AS t
          FROM {source})
    """


def _merged_sql(keys: str, group: str) -> str:
    return f"""
    , kept AS (
        SELECT * FROM tokens WHERE NOT regexp_full_match(term, '[0-9]+') AND term NOT IN ({_STOP_WORDS_SQL})
    ), counts AS (
        SELECT {keys} term, count(*) AS n FROM kept GROUP BY {keys} term
    ), keyed AS (
        SELECT *, CASE WHEN term LIKE '%s' AND term NOT LIKE '%ss' THEN term[:-2] ELSE term END AS base FROM counts
    ), merged AS (
        SELECT {keys} CASE WHEN bool_or(term = base) THEN base ELSE max(term) END AS term, sum(n)::BIGINT AS n
        FROM keyed GROUP BY {keys} base
    )
    """


REVIEW_WORD_FREQUENCIES_SQL = (
    _TRUSTED_REVIEWS_SQL
    + ", tokens AS ("
    + _tokens_sql("mart", "")
    + ")"
    + _merged_sql("", "")
    + "SELECT term, n FROM merged"
)

TOP_TERMS_PER_CATEGORY_SQL = (
    _TRUSTED_REVIEWS_SQL
    + """, pairs AS (
        SELECT DISTINCT product_id, primary_category FROM product_info
        WHERE product_id IS NOT NULL AND primary_category IS NOT NULL
    ), joined AS (SELECT p.primary_category, t.review_text FROM trusted t JOIN pairs p USING (product_id))
    , tokens AS ("""
    + _tokens_sql("joined", "primary_category,")
    + ")"
    + _merged_sql("primary_category,", "primary_category")
    + """SELECT * FROM (
        SELECT primary_category,
               row_number() OVER (PARTITION BY primary_category ORDER BY n DESC, term)::INTEGER AS rank, term, n
        FROM merged
    ) WHERE rank <= 20"""
)

WORD_CLOUD_TERMS_SQL = (
    _TRUSTED_REVIEWS_SQL
    + ", tokens AS ("
    + _tokens_sql("mart", "")
    + ")"
    + _merged_sql("", "")
    + f"""
    , plural AS (
        SELECT k.term, k.base FROM keyed k SEMI JOIN counts c ON c.term = k.base WHERE k.term <> k.base
    ), seqs AS (
        SELECT list_filter(
                   list_transform(
                       regexp_extract_all(review_text, '[\\p{{L}}\\p{{N}}_][\\p{{L}}\\p{{N}}_'']*'),
                       lambda t: CASE WHEN lower(t) LIKE '%''s' THEN lower(t)[:-3] ELSE lower(t) END),
                   lambda t: NOT regexp_full_match(t, '[0-9]+')) AS t
        FROM mart WHERE review_text IS NOT NULL
    ), positions AS (
        SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM seqs WHERE len(t) >= 2
    ), raw_pairs AS (
        SELECT t[i] AS a, t[i + 1] AS b FROM positions
    ), pairs AS (
        SELECT coalesce(pa.base, r.a) AS a, coalesce(pb.base, r.b) AS b, count(*) AS k
        FROM raw_pairs r LEFT JOIN plural pa ON pa.term = r.a LEFT JOIN plural pb ON pb.term = r.b
        WHERE r.a NOT IN ({_STOP_WORDS_SQL}) AND r.b NOT IN ({_STOP_WORDS_SQL})
        GROUP BY 1, 2
    ), total AS (
        SELECT sum(n)::DOUBLE AS big_n FROM merged
    ), scored AS (
        SELECT p.a, p.b, p.k::DOUBLE AS k, ca.n::DOUBLE AS ca, cb.n::DOUBLE AS cb, t.big_n
        FROM pairs p JOIN merged ca ON ca.term = p.a JOIN merged cb ON cb.term = p.b, total t
    ), colloc AS (
        SELECT a, b, k FROM scored
        WHERE big_n > ca AND big_n > cb AND -2 * (
              k * ln(greatest(cb / big_n, 1e-10)) + (ca - k) * ln(greatest(1 - cb / big_n, 1e-10))
            + (cb - k) * ln(greatest(cb / big_n, 1e-10)) + (big_n - ca - cb + k) * ln(greatest(1 - cb / big_n, 1e-10))
            - k * ln(greatest(k / ca, 1e-10)) - (ca - k) * ln(greatest(1 - k / ca, 1e-10))
            - (cb - k) * ln(greatest((cb - k) / (big_n - ca), 1e-10))
            - (big_n - ca - cb + k) * ln(greatest(1 - (cb - k) / (big_n - ca), 1e-10))) > 30
    ), discount AS (
        SELECT term, sum(k) AS d FROM (SELECT a AS term, k FROM colloc UNION ALL SELECT b AS term, k FROM colloc)
        GROUP BY term
    ), terms AS (
        SELECT m.term, (m.n - coalesce(d.d, 0))::BIGINT AS n FROM merged m LEFT JOIN discount d USING (term)
        UNION ALL
        SELECT a || ' ' || b AS term, k::BIGINT AS n FROM colloc
    ), top AS (
        SELECT term, n FROM terms WHERE n > 0 ORDER BY n DESC, term LIMIT 200
    )
    SELECT term, n, n / max(n) OVER () AS weight FROM top
    """
)
