"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverstar.functions.columns import ColumnOrName

BYTE_ORDER_MARK = "\ufeff"


def clean_text(value: ColumnOrName) -> Column:
    """Trim spaces and convert to lowercase. Tabs and non-breaking spaces count as content and are preserved."""
    return F.lower(F.trim(value))


def clean_text_columns(*names: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces the given text columns with their cleaned values."""
    return {name: clean_text(name) for name in names}


def clean_code(value: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase, the convention for currency codes."""
    return F.upper(F.trim(value))


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(value, F.lit(" \t")) == ""
