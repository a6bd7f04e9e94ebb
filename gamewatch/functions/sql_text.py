"""Helpers for formatting SQL literals and quoting identifiers.

An expression with hundreds of terms is much faster to build as one SQL string than term by term.
"""


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def sql_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name such as ``schema.table``."""
    return ".".join(map(sql_name, name.split(".")))
