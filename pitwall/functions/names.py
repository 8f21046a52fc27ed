"""Column expressions for formatting and normalising person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    reflect,
    regexp_replace,
    trim,
    when,
)


def full_name(forename: Column, surname: Column) -> Column:
    """Concatenate the untrimmed names with a space, returning null if either is null."""
    return concat(forename, lit(" "), surname)


def name_key(name: Column) -> Column:
    """Build a match key by normalising Unicode form, case and spaces. Accents are preserved."""
    # Spark has no NFC function, but it bundles ICU for collations. Calling ICU avoids a Python UDF.
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    return when(name.isNotNull(), regexp_replace(trim(lower(nfc_name)), " +", " "))
