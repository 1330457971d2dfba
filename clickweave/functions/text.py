"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space, and inner runs of it (Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_label(c: Column | str) -> Column:
    """Label as a person means it: white space removed at both ends, lower case."""
    return F.lower(strip_space(c))


@F.pandas_udf(T.StringType())
def nfc_lower(text: pd.Series) -> pd.Series:
    """Unicode NFC form, lower-cased one character at a time; Spark has no built-in for either, so this runs on Arrow batches."""
    return text.map(lambda s: "".join(map(str.lower, unicodedata.normalize("NFC", s))) if isinstance(s, str) else s)


def normalise_search_term(c: Column | str) -> Column:
    """Search term key: NFC, lower case per character, trimmed, inner spacing collapsed.

    Only the NFC and lower-case step leaves the JVM; the rest is built-in expressions.
    """
    lowered = nfc_lower(_col(c))
    return F.regexp_replace(F.regexp_replace(lowered, _EDGE_SPACE, ""), _INNER_SPACE, " ")


def referrer_host(c: Column | str) -> Column:
    """Host of a referrer URL in lower case, or null when it has no '://'.

    The host is the text after the first '://' up to the first '/', '?', '#' or ':'.
    """
    r = _col(c)
    pos = F.instr(r, "://")
    tail = F.substr(r, pos + F.lit(3))
    return F.when(pos > 0, F.lower(F.regexp_extract(tail, r"^([^/?#:]*)", 1)))
