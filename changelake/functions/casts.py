"""Small casting helpers."""

from __future__ import annotations

from pyspark.sql import Column


def try_cast(c: Column, type_name: str) -> Column:
    """Cast that yields NULL instead of failing under ANSI mode."""
    return c.try_cast(type_name)
