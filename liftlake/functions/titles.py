"""Title normalization, so that variants of the same title compare equal."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_form(title: Column) -> Column:
    """Normalize a title to lowercase Unicode NFC, with whitespace collapsed and trimmed.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply it to distinct titles.
    """

    @F.pandas_udf("string")
    def normalize_titles(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(normalize_titles(title), r"\s+", " "))
