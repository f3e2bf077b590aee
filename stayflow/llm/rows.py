"""Small helpers for tables of texts: row fingerprints, word shingles in SQL, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of ids or hashes that may be broadcast, 64 MB at most; a longer table is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def text_of(text_col: str) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(text_col), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """A 16-byte fingerprint of id and text, which tells rows apart where ids repeat or are NULL."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"), text_of(text_col))))


def broadcast_if_short(rows: DataFrame) -> DataFrame:
    """`rows` marked for a broadcast if there are few enough; counts them, so they should be stored."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def word_shingles(text: Column, width: int) -> Column:
    """Runs of `width` lower-case words (letters and digits) in a row, as texts; none if there are fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The array is bound to a lambda variable, so that it is made once and not for every shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= width, F.transform(F.sequence(F.lit(1), F.size(w) - (width - 1)), lambda i: F.array_join(F.slice(w, i, width), " "))
    ).otherwise(F.array().cast("array<string>"))))
