"""Product name cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation stripped from the product names in a stock lookup.
IGNORED_PUNCTUATION = ".!?'\""


def clean_name(text: Column | str) -> Column:
    """Remove ignored punctuation and all spaces."""
    return F.translate(text, IGNORED_PUNCTUATION + " ", "")


def split_names(text: Column | str, keep_inner_spaces: bool = False) -> Column:
    """Split a comma-separated list into an array of distinct names.

    By default all spaces are removed, so multi-word names cannot be looked up. With
    ``keep_inner_spaces``, names are trimmed instead and empty names are dropped.
    """
    if not keep_inner_spaces:
        return F.array_distinct(F.split(clean_name(text), ","))
    names = F.split(F.translate(text, IGNORED_PUNCTUATION, ""), ",")
    return F.array_distinct(
        F.array_remove(F.transform(names, lambda name: F.trim(name)), "")
    )


def plain_name(name: Column | str) -> Column:
    """Normalize a name: apply Unicode NFC, lowercase, collapse whitespace and trim."""
    # Spark has no built-in for Unicode normalization.
    nfc_name = F.pandas_udf(lambda names: names.str.normalize("NFC"), "string")(name)
    return F.trim(F.regexp_replace(F.lower(nfc_name), r"[ \t\r\n]+", " "))
