"""Split CSV text lines into fields with built-in expressions only.

Delivered files are stored one text line per row.  A line is split by a
regular expression that walks "comma, field" pairs, where a field is either
a double-quoted run (doubled quotes inside) that ends at a comma or the line
end, or any text without a comma.  Prefixing the line with a comma makes
every match consume at least one character, so empty fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
QUOTED_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'


def strip_line_end(line: Column) -> Column:
    """Remove trailing blanks, tabs and carriage returns."""
    return F.regexp_replace(line, r"[ \t\r]+$", "")


def unquote(field: Column) -> Column:
    """Drop enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED_FIELD_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """array<string> of the unquoted fields of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)
