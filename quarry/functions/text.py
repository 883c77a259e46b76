"""Tokenizers with the splitting rules of ``java.lang.String.split``.

``"a b".split(" ")`` on the JVM keeps leading and inner empty tokens but drops trailing
ones; an empty line yields one empty token and a line made only of delimiters yields
none.  Spark's ``split(str, pattern, -1)`` keeps trailing empties, so the helpers strip
the trailing delimiter run first and special-case the delimiter-only line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters, the meaning of \w without Unicode classes.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def _jvm_split(text: Column, delimiter: str, delimiter_run: str) -> Column:
    stripped = F.regexp_replace(text, f"(?:{delimiter_run})$", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on the single space character, JVM rules.

    ``' a  b  '`` gives ``['', 'a', '', 'b']``; ``''`` gives ``['']``; ``'   '`` gives ``[]``.
    Tabs and other characters stay inside tokens.
    """
    return _jvm_split(text, " ", " +")


def normalized_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` split on runs of non-word characters, JVM rules.

    Word characters are ASCII letters, digits and underscore, so accented letters,
    apostrophes and dashes separate words: ``"Don't stop."`` gives ``don, t, stop``.
    """
    return F.transform(_jvm_split(text, NON_WORD_RUN, NON_WORD_RUN), lambda t: F.lower(t))


def hashtags(text: Column) -> Column:
    """Tokens of ``text`` (split on single spaces) that start with ``#``, kept exactly.

    Case and trailing punctuation stay, repeats stay, and ``x#tag`` is not a hashtag.
    """
    return F.filter(F.split(text, " ", -1), lambda t: t.startswith("#"))


def strip_white(text: Column) -> Column:
    """``text`` without leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
