"""Description sections: parse their serialized text and route them to columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.schemas import SECTION_TYPE

# An unescaped \xNN escape of a Python literal, rewritten to the JSON form \u00NN.
_HEX_ESCAPE = "(?<!\\\\)((?:\\\\\\\\)*)\\\\x([0-9a-fA-F]{2})"
_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def parse_sections(col: Column | str) -> Column:
    """``array<struct<title, content>>`` from JSON or a Python literal; NULL if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.regexp_replace(c, _HEX_ESCAPE, "$1\\\\u00$2")
    return F.from_json(fixed, SECTION_TYPE, _JSON_OPTIONS)


def section_content(sections: Column, label: str) -> Column:
    """Content of the first section titled exactly ``label`` whose content is not NULL."""
    matches = F.filter(sections, lambda s: (s["title"] == F.lit(label)) & s["content"].isNotNull())
    return F.get(matches, 0)["content"]


def sections_to_json(sections: Column) -> Column:
    """JSON text of a section list; an empty list is '[]' and NULL stays NULL."""
    return F.to_json(sections)
