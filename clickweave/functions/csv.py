"""CSV fields of one line: comma separator, double quote as the quote character.

A field is either quoted (``"..."`` with inner quotes doubled) or unquoted (empty,
or starting with a character other than a comma or quote and running to the next
comma).  Fields keep their spaces.  Parsing is one JVM regular expression per
line, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats: the matcher neither recurses nor backtracks on long fields.
QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED_FIELD = '(?:[^,"][^,]*)?'
FIELD = f"({QUOTED_FIELD}|{UNQUOTED_FIELD})"


def fields_pattern(n_fields: int) -> str:
    """A whole-line pattern with one capture group per field."""
    return "(?s)^" + ",".join([FIELD] * n_fields) + "$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_fields(line, n_fields: int) -> Column:
    """True when the line parses into exactly ``n_fields`` fields."""
    return _col(line).rlike(fields_pattern(n_fields))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and undouble inner quotes; unquoted fields pass as is."""
    inner = F.regexp_replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def field(line, n_fields: int, index: int) -> Column:
    """The ``index``-th (1-based) field of a line that has ``n_fields`` fields, unquoted."""
    raw = F.regexp_extract(_col(line), fields_pattern(n_fields), index)
    return unquote(raw)


def quote_field(value) -> Column:
    """A field for CSV output: quoted, inner quotes doubled, only if it holds , " CR or LF."""
    value = _col(value)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
