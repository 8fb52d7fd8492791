"""Quoting for column names, which may contain dots, spaces or brackets when read from file headers."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_identifier_list(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))
