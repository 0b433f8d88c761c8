"""Text expressions: words, n-grams, normalized titles and log levels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters; digits, punctuation and white space separate words.
WORD_PATTERN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of the lower-cased text; null text gives null (no words)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def word_ngrams(word_array: Column | str, n: int) -> Column:
    """Array of the n-grams (space-joined consecutive words) of a word array; empty if too short."""
    w = _col(word_array)
    grams = F.transform(
        F.sequence(F.lit(1), F.size(w) - (n - 1)),
        lambda i: F.concat_ws(" ", *[F.element_at(w, i + k) for k in range(n)]),
    )
    return F.when(F.size(w) >= n, grams).otherwise(F.array().cast("array<string>"))


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_level(level: Column | str) -> Column:
    """Log level trimmed and upper-cased, with WARNING spelled WARN; null stays null."""
    up = F.upper(trim_space(level))
    return F.when(up == "WARNING", F.lit("WARN")).otherwise(up)


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_title(title: Column | str) -> Column:
    """Unicode NFC form, white space runs collapsed to one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(_nfc(_col(title)), r"\s+", " ")
    return F.lower(trim_space(collapsed))
