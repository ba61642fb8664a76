"""Column expressions for normalizing and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_handle_sign(name: Column) -> Column:
    """Remove a single leading `@` from the name."""
    return F.when(name.startswith("@"), F.substr(name, F.lit(2))).otherwise(name)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def plain_text(text: Column) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def words(text: Column, min_length: int = 1) -> Column:
    """Extract lowercase Unicode alphanumeric tokens of at least `min_length`, in order."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[\p{{L}}\p{{N}}]{{{min_length},}}"), 0
    )


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags: the letters, numbers and underscores after a `#`."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"#([\p{L}\p{N}_]+)"), 1)
    )
