"""Column expressions that cut text into words, fields and characters.

The tokenisers differ on purpose:

* `space_tokens` mirrors a JVM `String.split(" ")`: trailing empty fields are
  dropped, inner and leading ones kept; an empty line is one empty token and a
  non-empty line of spaces has none. Case, tabs and punctuation stay in tokens.
* `folded_words` lower-cases and splits at runs of whitespace, dropping empty
  tokens, for case-insensitive counts.
* `ml_tokens` lower-cases, drops trailing whitespace and splits at every single
  whitespace character, the way the text-model jobs tokenise. `whitespace_fields`
  does the same, but finds no token in a text of only whitespace.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of a Java regular expression `\s`: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"



def empty_strings() -> Column:
    """An empty `array<string>` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_pattern(delimiter: str) -> str:
    """A regular expression that matches `delimiter` literally."""
    return r"\Q" + delimiter + r"\E"


def split_fields(text: Column | str, delimiter: str = " ") -> Column:
    """Split at every `delimiter`, dropping trailing empty fields.

    Same result as JVM `String.split` with a one-character literal delimiter:
    `"a,,b,"` gives `[a, "", b]`, `""` gives `[""]` and `",,"` gives `[]`.
    """
    text = _col(text)
    stripped = F.rtrim(text, F.lit(delimiter))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", empty_strings())
        .otherwise(F.split(stripped, _literal_pattern(delimiter), -1))
    )


def space_tokens(line: Column | str) -> Column:
    """Words of a line split at single spaces (see the module notes)."""
    return split_fields(line, " ")


def space_words(line: Column | str) -> Column:
    """Words split at single spaces with every empty token removed."""
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != "")


def count_space_fields(line: Column | str) -> Column:
    """`size(space_tokens(line))` without building the array.

    After right-trimming spaces every remaining space separates two fields,
    so the count is the number of spaces plus one; an empty line counts 1 and
    a non-empty all-space line 0.
    """
    line = _col(line)
    stripped = F.rtrim(line, F.lit(" "))
    spaces = F.length(stripped) - F.length(F.replace(stripped, F.lit(" "), F.lit("")))
    return (
        F.when(line == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(spaces + 1)
        .cast("int")
    )


def folded_words(line: Column | str) -> Column:
    """Lower-cased words split at runs of whitespace, empty tokens dropped."""
    parts = F.split(F.lower(_col(line)), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda w: w != "")


# Spark SQL for the text-model tokeniser, over a text column `{text}`: lower-case
# (null read as empty), drop trailing whitespace, split at every whitespace
# character. Kept as SQL so that saved pipelines can carry it.
ML_TOKENS_SQL = (
    r"CASE WHEN regexp_replace(lower(coalesce({text}, '')), '[ \\t\\n\\x0B\\f\\r]+\\z', '') = '' "
    r"THEN array('') "
    r"ELSE split(regexp_replace(lower(coalesce({text}, '')), '[ \\t\\n\\x0B\\f\\r]+\\z', ''), "
    r"'[ \\t\\n\\x0B\\f\\r]', -1) END"
)


def ml_tokens(text: str) -> Column:
    """Lower-case, drop trailing whitespace, split at each whitespace character.

    Inner empty tokens are kept; an empty (or all-whitespace) text gives one
    empty token; a null text is read as empty.
    """
    return F.expr(ML_TOKENS_SQL.format(text=f"`{text}`"))


def whitespace_fields(text: str) -> Column:
    """Lower-cased text split at each whitespace character, without trailing empty tokens.

    As a JVM split does it: inner and leading empty tokens stay, an empty text is
    one empty token, and one of only whitespace has none. Null for a null text.
    """
    text = F.col(text)
    kept = F.regexp_replace(F.lower(text), WHITESPACE_CLASS + r"+\z", "")
    tokens = F.when((kept == "") & (text != ""), empty_strings()).otherwise(F.split(kept, WHITESPACE_CLASS, -1))
    return F.when(text.isNotNull(), tokens)


def code_points(text: Column | str) -> Column:
    """The characters of a string, one Unicode code point each.

    A character outside the basic plane stays whole; line breaks, tabs and
    combining marks are characters of their own.
    """
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def contains_literal(text: Column | str, needle: str) -> Column:
    """Case-sensitive, code-point-exact substring test."""
    return F.contains(_col(text), F.lit(needle))
