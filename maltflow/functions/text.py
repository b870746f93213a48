"""Text keys used to compare brewery attributes.

All of these are JVM-side column expressions.  Unicode normalization goes
through ICU, which ships with Spark, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltflow.functions.columns import as_column

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _compose(c: Column, compatibility: bool) -> Column:
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(compatibility)))


def nfc(c) -> Column:
    """Unicode NFC form: composed and decomposed accents become the same text."""
    return _compose(as_column(c), False)


def nfkc(c) -> Column:
    """Unicode NFKC form: also folds compatibility characters such as ligatures."""
    return _compose(as_column(c), True)


def trim_space(c) -> Column:
    """Removes leading and trailing white space of any kind, not only blanks."""
    return F.regexp_replace(as_column(c), r"(?U)^\s+|\s+$", "")


def state_key(c) -> Column:
    """State in NFC form, trimmed and lower-cased; empty text gives NULL."""
    key = F.lower(trim_space(nfc(c)))
    return F.when(key != "", key)


def city_key(c) -> Column:
    """City in NFC form, trimmed and lower-cased; empty text gives NULL."""
    key = F.lower(trim_space(nfc(c)))
    return F.when(key != "", key)


def normal_type(c) -> Column:
    """Brewery type trimmed and lower-cased, with NULL or empty read as 'unknown'."""
    t = F.lower(trim_space(as_column(c)))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def name_key(c) -> Column:
    """Name in NFKC form, lower-cased, keeping only letters and digits."""
    return F.regexp_replace(F.lower(nfkc(c)), r"[^\p{L}\p{N}]", "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = as_column(c)
    return c.isNull() | (trim_space(c) == "")


def web_host(c) -> Column:
    """Host of a web address: trimmed, lower-cased, without scheme, 'www.' or path.

    NULL when the address is NULL or nothing is left.
    """
    url = F.lower(trim_space(as_column(c)))
    url = F.regexp_replace(url, r"^https?://", "")
    url = F.regexp_replace(url, r"^www\.", "")
    host = F.regexp_extract(url, r"^([^/?#:]*)", 1)
    return F.when(host != "", host)


def phone_digits(c) -> Column:
    """The ASCII digits of a phone text, in order; empty when it has none."""
    return F.regexp_replace(as_column(c), r"[^0-9]", "")


def national_phone(c) -> Column:
    """Ten-digit national number: ten digits as they are, or the last ten of
    eleven digits that start with '0'; otherwise NULL."""
    d = phone_digits(c)
    return (
        F.when(F.length(d) == 10, d)
        .when((F.length(d) == 11) & d.startswith("0"), F.substring(d, 2, 10))
    )
