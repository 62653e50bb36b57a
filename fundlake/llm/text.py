"""Text expressions that treat bytes beyond ASCII as they are."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, all other letters unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
