"""Identifier quoting for SQL expressions."""


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"
