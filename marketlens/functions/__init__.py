"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from marketlens.functions.columns import (
    decimal_text,
    nan_to_null,
    parse_iso_timestamp,
    safe_div,
    utc_day,
)
from marketlens.functions.text import article_text, lower_text

__all__ = ["article_text", "decimal_text", "lower_text", "nan_to_null",
           "parse_iso_timestamp", "safe_div", "utc_day"]
