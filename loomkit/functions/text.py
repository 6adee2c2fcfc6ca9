"""Column expressions for splitting text into lines, tokens and hashtags.

Every function here takes and returns a ``Column`` and uses only built-in
Spark SQL functions, so the work stays in the JVM inside whole-stage codegen
and serves batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens for the whitespace tokenizer: space, tab,
# line feed, carriage return and form feed. Vertical tab and no-break space
# are deliberately not in the set.
WHITESPACE_TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lines(content: Column | str) -> Column:
    """Split a whole file's content into an array of lines.

    Lines end at LF; a CR directly before an LF belongs to the terminator,
    a final LF does not start another line, and empty content has no lines
    (the result is NULL, which ``explode`` turns into zero rows). A lone CR
    stays inside its line.
    """
    c = F.replace(_col(content), F.lit("\r\n"), F.lit("\n"))
    body = (
        F.when(c == "", F.lit(None).cast("string"))
        .when(c.endswith("\n"), F.left(c, F.length(c) - 1))
        .otherwise(c)
    )
    return F.split(body, "\n", -1)


def split_space(s: Column | str) -> Column:
    """Tokenize at every single space, keeping empty inner tokens.

    Empty tokens between adjacent spaces and before a leading space are kept,
    trailing empty tokens are dropped, an empty string gives one empty token
    and a string of only spaces gives none. Tabs, line breaks and no-break
    spaces stay inside tokens.
    """
    s = _col(s)
    trimmed = F.rtrim(s)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_whitespace(s: Column | str) -> Column:
    """Tokenize at runs of space, tab, LF, CR and form feed; no empty tokens."""
    return F.regexp_extract_all(_col(s), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text`` that start with ``#``.

    A bare ``#`` and ``#word,`` are tags; the full-width sign and ``a#b`` are
    not. Tokens are kept unchanged, so case and Unicode form matter.
    """
    tokens = F.split(_col(text), " ", -1)
    return F.filter(tokens, lambda t: t.startswith("#"))


def count_containing(tokens: Column, needle: str) -> Column:
    """Number of elements of a string array that contain ``needle``."""
    return F.size(F.filter(tokens, lambda t: t.contains(needle)))
