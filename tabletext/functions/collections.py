"""Column expressions over arrays, maps and structs.

All are Spark higher-order or collection functions, evaluated inside the
JVM row by row; none gathers data across rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletext.functions.text import empty_strings


def upper_each(words: Column) -> Column:
    """Each string upper-cased (full Unicode mapping: 'ß' gives 'SS'); null stays null."""
    return F.transform(words, lambda w: F.upper(w))


def map_values_containing(entries: Column, needle: str) -> Column:
    """The map restricted to entries whose value contains `needle` (case-sensitive)."""
    return F.map_filter(entries, lambda k, v: F.coalesce(F.contains(v, F.lit(needle)), F.lit(False)))


def set_with(words: Column, word: str) -> Column:
    """The distinct elements plus `word`, each once, ascending by code point."""
    return F.array_sort(F.array_union(F.coalesce(words, empty_strings()), F.array(F.lit(word))))


def has_element(words: Column, word: str) -> Column:
    """Whether the list holds `word`; false for a null list."""
    return F.coalesce(F.array_contains(words, F.lit(word)), F.lit(False))


def fold_left(values: Column, fn) -> Column:
    """((x1 op x2) op x3) ..., with no seed; null for an empty list."""
    return F.when(F.size(values) > 0, F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))), F.get(values, 0), fn))


def fold_right(values: Column, fn) -> Column:
    """x1 op (x2 op (... op xn)), with no seed; null for an empty list."""
    rev = F.reverse(values)
    return F.when(
        F.size(values) > 0,
        F.aggregate(F.slice(rev, 2, F.greatest(F.size(rev) - 1, F.lit(0))), F.get(rev, 0), lambda acc, x: fn(x, acc)),
    )
