"""Column expressions for raw text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.length(text)  # one byte a character: lower() changes A-Z alone
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
