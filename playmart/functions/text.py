"""Text normalisation for comparisons that ignore case, extra spaces and Unicode composition."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Convert ``text`` to lowercase Unicode NFC, trimming and collapsing spaces."""

    # Spark has no Unicode normalisation. The UDF is local, so it is pickled by value for executors.
    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    collapsed = regexp_replace(trim(text), " {2,}", " ")
    # ASCII is already in NFC, so only non-ASCII text is passed to the UDF.
    non_ascii = when(octet_length(collapsed) > length(collapsed), collapsed)
    return lower(coalesce(normalize_nfc(non_ascii), collapsed))
