"""Column name quoting, so that names with special characters, such as ``Stem.Count``, resolve literally."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating special characters literally."""
    return col(quote_identifier(name))
