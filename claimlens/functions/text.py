"""Text clean-up that follows Python's string semantics, expressed natively.

Spark's ``trim`` removes only spaces and ``initcap`` starts a word only after a
space. Claim feeds carry tabs, no-break and ideographic spaces, slashes and
apostrophes, so these helpers rebuild Python's ``str.strip`` and ``str.title``
from built-in expressions that stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the CSV reader the feed was designed for (the pandas
# defaults): a field equal to one of these, byte for byte, is missing.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Python's str.isspace() accepts, derived from Python itself so
# the set follows the interpreter's Unicode tables (29 characters).
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_ASCII_WHITESPACE = "".join(c for c in WHITESPACE if c.isascii())

# ASCII letters and the space character.
_ASCII_LETTERS_AND_SPACE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz "

# A "cased" character in Python's sense: upper, lower or title case letter.
_UNCASED = r"[^\p{Lu}\p{Ll}\p{Lt}]"


def null_tokens_to_null(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strip_ws(c: Column) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space.

    ``btrim`` compares the ends of a text with every character it is given, so
    ASCII text is compared with ASCII white space only.
    """
    ascii_text = F.octet_length(c) == F.length(c)
    return F.btrim(c, F.when(ascii_text, F.lit(_ASCII_WHITESPACE)).otherwise(F.lit(WHITESPACE)))


def title_case(c: Column) -> Column:
    """Python ``str.title()``: upper-case a letter that follows a non-letter.

    ``initcap`` lower-cases everything and capitalises after a space, so a space
    is inserted after every uncased character, ``initcap`` runs, and exactly the
    inserted spaces are removed again.
    """
    spaced = F.regexp_replace(c, f"({_UNCASED})", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), f"({_UNCASED}) ", "$1")
    # Text of ASCII letters and spaces only: words start exactly after
    # spaces, so initcap alone is Python's title(); no regex is needed.
    plain = F.length(F.translate(c, _ASCII_LETTERS_AND_SPACE, "")) == 0
    return F.when(plain, F.initcap(c)).otherwise(general)


def blank_to_unknown(c: Column, unknown: str = "Unknown") -> Column:
    """Null, empty or the text ``nan`` become ``unknown``; expects stripped text."""
    return F.when(c.isNull() | c.isin("", "nan"), F.lit(unknown)).otherwise(c)
