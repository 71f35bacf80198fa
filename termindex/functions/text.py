"""Column expressions for words, file names and document names.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five delimiters:
# space, tab, line feed, carriage return and form feed. Vertical tab, NBSP,
# U+3000, U+2028 and '#' are ordinary word characters.
WORD_PATTERN = r"[^ \t\n\r\f]+"
DELIMITER_PATTERN = r"[ \t\n\r\f]+"

# A byte-order mark at the very start of a file is not text.
BYTE_ORDER_MARK = "\ufeff"

# Landed files are named "<document>" plus a 14-character suffix such as
# ".txt.segmented"; the index job cuts exactly that many characters.
DOC_SUFFIX_CHARS = 14

# Words that start with an ASCII letter or digit are dropped by the report job.
# The test is a whole-string match in which '.' does not cross U+0085, U+2028
# or U+2029, so a word containing one of those three is kept.
ASCII_LED_PATTERN = r"\A[0-9a-zA-Z][^\u0085\u2028\u2029]*\z"


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and blank text give an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_pieces(text: Column) -> Column:
    """``text`` split at runs of delimiters: the words, plus an empty string
    where the text starts or ends with a delimiter. Exploding this and dropping
    the empty pieces is the fastest way to get one row per word."""
    return F.split(text, DELIMITER_PATTERN)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    """Hidden files (base name starting with '_' or '.') are never indexed."""
    return F.left(name, F.lit(1)).isin("_", ".")


def without_mark(text: Column, offset: Column) -> Column:
    """Drop a leading byte-order mark from the first line of a file."""
    return F.when(
        (offset == 0) & text.startswith(BYTE_ORDER_MARK), F.substring(text, F.lit(2), F.length(text))
    ).otherwise(text)


def doc_name(name: Column, strip_chars: int = DOC_SUFFIX_CHARS) -> Column:
    """Document name: the file's base name minus its last ``strip_chars`` characters.

    The characters are cut whatever they are, so ``x.TXT.segmented`` and
    ``x.txt.segmented`` name the same document. A name that is not longer than
    the suffix cannot name a document, and the job fails rather than silently
    merging such files into the empty name.
    """
    if strip_chars == 0:
        return name
    return F.when(
        F.length(name) > strip_chars, F.left(name, F.length(name) - strip_chars)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"file name is not longer than its {strip_chars}-character suffix: "),
                name,
            )
        )
    )


def is_ascii_led(term: Column) -> Column:
    """True for words the report job drops as ASCII-led."""
    return term.rlike(ASCII_LED_PATTERN)


def record_order(term: Column) -> Column:
    """Sort key of index and report records: the term followed by '#'.

    Spark compares strings by their UTF-8 bytes, so ordering by this key puts
    ``a!`` before ``a`` before ``a$`` and ``10`` before ``9``.
    """
    return F.concat(term, F.lit("#"))

