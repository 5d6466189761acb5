"""DNS names as stored: mixed case, with or without the final dot."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(c: Column | str) -> Column:
    """The name with A-Z in lower case and a final dot; other letters stay, NULL stays NULL."""
    lower = F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(lower.endswith("."), lower).otherwise(F.concat(lower, F.lit(".")))
