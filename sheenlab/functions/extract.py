"""Field extraction from stored page text, card fields and request URLs, as built-in expressions.

``regexp_extract`` gives '' when nothing matches, so every extractor turns ''
into null; numbers go through ``try_cast`` so bad text gives null, not an error.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review-feed product id markers in detail pages, tried in this order (any letter case).
PRODUCT_ID_PATTERNS = (
    r"""(?i)data-bv-product-id=['"]([^'"]+)""",
    r"""(?i)"bvProductId"\s*:\s*['"]([^'"]+)['"]""",
    r"""(?i)"ProductId"\s*[:=]\s*['"]([^'"]+)['"]""",
    r"(?i)ProductId:eq:([A-Za-z0-9_-]+)",
    r"(?i)productId=([A-Za-z0-9_-]+)",
    r"(?i)(default-[0-9]{3,}-[0-9]{3,})",
)

# Names of the review-feed key in configuration scripts.
KEY_NAMES = ("passkey", "apiKey")

# Notations of a setting: name, ':' or '=', quoted value.  NAME stands for the setting's names.
BARE_SETTING = r"""NAME\s*[:=]\s*['"]([A-Za-z0-9]+)['"]"""
ANY_CASE_SETTING = r"""(?i)NAME\s*[:=]\s*['"]([A-Za-z0-9-]+)['"]"""
QUOTED_SETTING = r"""(?i)['"]NAME['"]\s*[:=]\s*['"]([^'"]+)['"]"""

# Keywords of review traffic in captured request URLs (matched on the lower-cased URL).
REVIEW_URL_KEYWORDS = ("bazaarvoice", "reviews.json", "/reviews", "review?", "ugc")
# Keywords of review-widget configuration scripts.
CONFIG_URL_KEYWORDS = ("api-config.js", "swat_reviews-config.js", "rating_summary-config.js")
# Keywords of direct review-feed calls.
FEED_CALL_URL_KEYWORDS = ("data/reviews.json",)

# Optional currency then a run of digits, commas and dots: the leftmost price in card text.
PRICE_PATTERN = r"([A-Z]{3}|RM|S\$|€|\$)? *([0-9.,]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_or_null(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The group of the leftmost match, or null when there is none (or the text is null)."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def setting(c: Column | str, names: tuple[str, ...] | list[str], notation: str = QUOTED_SETTING) -> Column:
    """Value of the leftmost setting in a text that has one of the names and the notation, else null."""
    return extract_or_null(c, notation.replace("NAME", f"(?:{'|'.join(map(re.escape, names))})"))


def first_matching(c: Column | str, patterns: tuple[str, ...] | list[str]) -> Column:
    """Struct of ``value`` and 1-based pattern ``number`` for the first pattern in order that matches anywhere, else null.

    Each pattern runs once, and those after the first match don't run.
    """

    def match(number: int, pattern: str) -> Column:
        found = F.array(F.regexp_extract(_col(c), pattern, 1))
        return F.transform(found, lambda v: F.when(v != "", F.struct(v.alias("value"), F.lit(number).alias("number"))))[0]

    return F.coalesce(*[match(i, p) for i, p in enumerate(patterns, 1)])


def url_has_any(url: Column | str, keywords: tuple[str, ...] | list[str]) -> Column:
    """The lower-cased URL holds one of the keywords as a literal substring."""
    low = F.lower(_col(url))
    return reduce(lambda a, b: a | b, [low.contains(k) for k in keywords])


def star_rating(style: Column | str) -> Column:
    """Stars out of five from a CSS width percentage: first digit run / 20, rounded to 2 places."""
    digits = extract_or_null(style, r"([0-9]+)")
    return F.round(digits.try_cast("double") / F.lit(20.0), 2)


def first_integer(text: Column | str) -> Column:
    """The first run of digits as a long (so '1,234' gives 1)."""
    return extract_or_null(text, r"([0-9]+)").try_cast("bigint")


def collapse_spaces(text: Column | str) -> Column:
    """White-space runs made one space."""
    return F.regexp_replace(_col(text), r"(?U)\s+", " ")


def price_currency(text: Column | str) -> Column:
    """Currency of the leftmost price match (three capitals, RM, S$, € or $), else null."""
    return extract_or_null(collapse_spaces(text), PRICE_PATTERN, 1)


def price_amount(text: Column | str) -> Column:
    """Amount of the leftmost price match with commas removed; null when it is not a number."""
    run = extract_or_null(collapse_spaces(text), PRICE_PATTERN, 2)
    return F.regexp_replace(run, ",", "").try_cast("double")
