"""Normalization of manually entered labels."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def normalize_label(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only; return null if the result is empty."""
    return nullif(
        translate(trim(text), string.ascii_uppercase, string.ascii_lowercase), lit("")
    )
