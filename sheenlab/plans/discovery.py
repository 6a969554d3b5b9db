"""Jobs that find feed identifiers in stored text: product ids in detail pages, feed keys in scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheenlab.functions.extract import ANY_CASE_SETTING, BARE_SETTING, KEY_NAMES, PRODUCT_ID_PATTERNS, QUOTED_SETTING, first_matching, setting
from sheenlab.sources.tables import read_input


def page_product_ids(pages: DataFrame, patterns: tuple[str, ...] = PRODUCT_ID_PATTERNS) -> DataFrame:
    """Per page: the id of the first marker pattern that matches anywhere, and that pattern's number."""
    found = pages.select("page_id", first_matching("html", patterns).alias("found"))
    return found.select("page_id", F.col("found.value").alias("product_id"), F.col("found.number").alias("pattern"))


def first_key_per_group(
    scripts: DataFrame, group: str = "site", priority: str = "priority", tiebreak: str = "script_id"
) -> DataFrame:
    """Per group, the key of the first script (by priority, then id) that holds one; null if none does.

    A ``min_by`` aggregate: partial results per task, so a site with many
    scripts never gathers them in one place.
    """
    keyed = scripts.withColumn("_key", setting("text", KEY_NAMES))
    has = F.col("_key").isNotNull()
    best = F.min_by(
        F.when(has, F.struct(F.col("_key").alias("passkey"), F.col(tiebreak).alias("script_id"))),
        F.when(has, F.struct(F.col(priority), F.col(tiebreak))),
    )
    return keyed.groupBy(group).agg(best.alias("_best")).select(group, "_best.passkey", "_best.script_id")


def product_id_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review-feed product id of every stored detail page."""
    return page_product_ids(read_input(spark, tables_dir, "detail_pages"))


def passkey_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's review-feed key from its first readable configuration script holding one."""
    return first_key_per_group(read_input(spark, tables_dir, "config_scripts"))


def feed_key_notations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed key of every configuration script in each notation, to find keys that discovery doesn't see."""
    notations = {"bare_key": BARE_SETTING, "any_case_key": ANY_CASE_SETTING, "quoted_key": QUOTED_SETTING}
    keys = [setting("text", KEY_NAMES, notation).alias(name) for name, notation in notations.items()]
    return read_input(spark, tables_dir, "config_scripts").select("script_id", "site", *keys)


# DuckDB SQL over the raw tables (registered as views) stating the same results.
FEED_KEY_NOTATIONS_SQL = """
SELECT script_id, site,
       nullif(regexp_extract(text, '(?:passkey|apiKey)\\s*[:=]\\s*[''"]([A-Za-z0-9]+)[''"]', 1), '') AS bare_key,
       nullif(regexp_extract(text, '(?i)(?:passkey|apikey)\\s*[:=]\\s*[''"]([A-Za-z0-9-]+)[''"]', 1), '') AS any_case_key,
       nullif(regexp_extract(text, '(?i)[''"](?:passkey|apikey)[''"]\\s*[:=]\\s*[''"]([^''"]+)[''"]', 1), '') AS quoted_key
FROM config_scripts
"""

PASSKEY_DISCOVERY_SQL = """
WITH keyed AS (
    SELECT site, priority, script_id,
           nullif(regexp_extract(text, '(?i)[''"](?:passkey|apikey)[''"]\\s*[:=]\\s*[''"]([^''"]+)[''"]', 1), '') AS passkey
    FROM config_scripts
)
SELECT site, arg_min(passkey, (priority, script_id)) FILTER (WHERE passkey IS NOT NULL) AS passkey,
       arg_min(script_id, (priority, script_id)) FILTER (WHERE passkey IS NOT NULL) AS script_id
FROM keyed GROUP BY site
"""

PRODUCT_ID_DISCOVERY_SQL = """
WITH found AS (
    SELECT page_id,
           nullif(regexp_extract(html, '(?i)data-bv-product-id=[''"]([^''"]+)', 1), '') AS p1,
           nullif(regexp_extract(html, '(?i)"bvProductId"\\s*:\\s*[''"]([^''"]+)[''"]', 1), '') AS p2,
           nullif(regexp_extract(html, '(?i)"ProductId"\\s*[:=]\\s*[''"]([^''"]+)[''"]', 1), '') AS p3,
           nullif(regexp_extract(html, '(?i)ProductId:eq:([A-Za-z0-9_-]+)', 1), '') AS p4,
           nullif(regexp_extract(html, '(?i)productId=([A-Za-z0-9_-]+)', 1), '') AS p5,
           nullif(regexp_extract(html, '(?i)(default-[0-9]{3,}-[0-9]{3,})', 1), '') AS p6
    FROM detail_pages
)
SELECT page_id, coalesce(p1, p2, p3, p4, p5, p6) AS product_id,
       CASE WHEN p1 IS NOT NULL THEN 1 WHEN p2 IS NOT NULL THEN 2 WHEN p3 IS NOT NULL THEN 3
            WHEN p4 IS NOT NULL THEN 4 WHEN p5 IS NOT NULL THEN 5 WHEN p6 IS NOT NULL THEN 6 END::INTEGER AS pattern
FROM found
"""
