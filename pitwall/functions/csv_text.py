"""Parse CSV records whose schema is defined by each file's header.

``from_csv`` requires one schema for all rows and does not expose a record's field count, so it
cannot handle files that reorder, add or drop columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from pitwall.functions.parsing import is_full_match

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)"), 1
    )
    return transform(fields, _unquote)


def get_field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Return the field for the first header column equal to ``name``, or null if there is none."""
    return get(fields, array_position(header, name).cast("int") - 1)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & is_full_match(field, _QUOTED_FIELD_PATTERN)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
