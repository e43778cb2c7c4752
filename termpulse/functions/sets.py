"""Hashed membership tests over large literal sets, built as SQL text.

Building ``col.isin(words)`` from Python costs one gateway call per literal;
for a lexicon of thousands of words that dominates the job's start-up. The
same expression written as SQL text is parsed once inside the JVM, where the
optimizer turns the long IN-list into a hashed set lookup.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(var: str, values: Iterable[str]) -> str:
    """``var IN (...)``; an empty set gives ``false``."""
    vals = sorted(set(values))
    if not vals:
        return "false"
    return f"{var} IN ({', '.join(sql_string(v) for v in vals)})"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
