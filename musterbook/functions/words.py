"""Word tokenization shared by questions and the phrases matched against them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of runs of letters and decimal digits, lowercasing only ASCII letters."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def most_words(text: str) -> int:
    """Return an upper bound on the number of tokens :func:`words` produces for ``text``."""
    return 1 + sum(
        not (character.isascii() and character.isalnum()) for character in text
    )
