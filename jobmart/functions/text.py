"""Text column functions: white-space cleanup and normalized comparison keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from jobmart.session import ship_package

# ASCII white space as the cleanup step understands it (no-break space excluded).
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]+"
# Any Unicode white space, no-break space included.
UNICODE_WS = "(?U)\\s+"


def _nfc_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v if v is None or unicodedata.is_normalized("NFC", v)
                      else unicodedata.normalize("NFC", v))


nfc_udf = pandas_udf(_nfc_series, T.StringType())


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column (Spark has no built-in for it)."""
    ship_package()
    return nfc_udf(F.col(col) if isinstance(col, str) else col)


def collapse_ascii_ws(col: Column | str) -> Column:
    """Runs of ASCII white space become one space; both ends are trimmed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, ASCII_WS, " "))


def folded(text: Column) -> Column:
    """Any white-space run (no-break space too) to one space, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(text, UNICODE_WS, " ")))


def norm_key(col: Column | str) -> Column:
    """Comparison key: the NFC form, :func:`folded`."""
    return folded(nfc(col))


def is_blank(col: Column | str) -> Column:
    """True for a non-NULL value that is empty once white space, no-break space included, is removed."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.regexp_replace(c, "(?U)\\s", "") == "")


def strip_url_suffix(col: Column | str) -> Column:
    """A URL without its query string and fragment (from the first '?' or '#')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "(?s)[?#].*$", "")


def strip_line(col: Column | str) -> Column:
    """A raw line without spaces, tabs, carriage returns and line feeds at its ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")
