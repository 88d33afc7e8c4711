"""Join keys for matching strings within edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

EDIT_KEY_COLUMNS = ["edit_at", "edit_rest"]


def with_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per placement of a single-character wildcard in ``text_col``.

    The wildcard either replaces a character or is inserted. Each key consists of the wildcard's
    position and the remaining text. Two strings share a key if and only if they differ by at most
    one inserted, deleted or substituted code point, so matches need no further verification.
    """
    positions_df = df.selectExpr(
        "*", f"explode(sequence(0, length({text_col}))) AS edit_at"
    )
    deletion_sql = f"concat(left({text_col}, edit_at), substr({text_col}, edit_at + 2))"
    return positions_df.selectExpr(
        "*", f"explode(array_distinct(array({text_col}, {deletion_sql}))) AS edit_rest"
    )
