"""Text and payload helpers: reject reasons, JSON payloads, message lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(columns: list[str], names: list[str] | None = None) -> Column:
    """A UTF-8 JSON object of the given columns as bytes, keeping NULL fields.

    Used to keep a rejected row as its payload so it can be replayed later.
    """
    names = names or columns
    s = F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    return F.encode(F.to_json(s, {"ignoreNullFields": "false"}), "UTF-8")


def messages_json(messages_col) -> Column:
    """JSON array text of a message list, ``[]`` when empty."""
    c = F.col(messages_col) if isinstance(messages_col, str) else messages_col
    return F.to_json(c)


def null_as(text_col, placeholder: str = "<null>") -> Column:
    """Show a NULL as a visible placeholder inside a message."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(c, F.lit(placeholder))
