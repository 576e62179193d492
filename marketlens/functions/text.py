"""Text expressions for article matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_text(title="title", desc="desc") -> Column:
    """``title + ' ' + desc`` with missing parts read as empty text."""
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(desc) if isinstance(desc, str) else desc
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(d, F.lit("")))


def lower_text(c) -> Column:
    """Full Unicode lower case (the JVM's locale-independent rules)."""
    return F.lower(F.col(c) if isinstance(c, str) else c)
