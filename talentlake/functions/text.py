"""Column functions for text normalisation and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and digits, plus `+` and `#` to match language names such as c++ and c#.
WORD = r"[\p{L}0-9+#]+"

_DIGEST_BYTES = 32


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def words(text: Column | str) -> Column:
    """Tokenise the text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def answer_list(text: Column | str) -> Column:
    """Split a `;`-separated answer into distinct, normalised, sorted entries. A missing answer gives an empty array."""
    entries = F.transform(F.split(F.coalesce(text, F.lit("")), ";"), folded)
    return F.sort_array(F.array_except(entries, F.array(F.lit(""), F.lit("na"))))


def fingerprint(text: Column | str) -> Column:
    """Return an equality key of at most 32 bytes: the raw bytes for short text, otherwise its SHA-256 digest."""
    text = as_column(text)
    is_short = F.octet_length(text) < _DIGEST_BYTES
    return F.when(is_short, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))
