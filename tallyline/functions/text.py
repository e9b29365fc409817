"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters and the four information separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words consist of letters, combining marks and numbers. Marks are included so decomposed accents do not split words.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~text_or_empty(text).rlike(f"[^{WHITESPACE}]")


def extract_words(text: Column) -> Column:
    """Extract all words in order, without normalization. Null input returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)
