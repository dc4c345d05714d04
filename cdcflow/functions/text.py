"""Strict CSV field parsing and key text normalisation."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# An optional sign followed by ASCII digits, with no surrounding characters.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_csv_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type``, returning null if it is empty or invalid.

    Integer parsing is stricter than a cast, which would also accept padding such as `` 12``.
    """
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, IntegralType):
        text = F.when(text.rlike(INTEGER_PATTERN), text)
    return text.try_cast(data_type)


def normalize_key_text(text: Column) -> Column:
    """Normalise text to Unicode NFC, lowercase it, trim spaces and collapse repeated spaces.

    Spark has no Unicode normalisation, so non-ASCII text goes through a pandas UDF. Apply this to
    distinct keys rather than to every row.
    """
    repeated_spaces = re.compile(" {2,}")

    def normalize(value: str) -> str:
        return repeated_spaces.sub(
            " ", unicodedata.normalize("NFC", value).lower()
        ).strip(" ")

    @F.pandas_udf(StringType())
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize, na_action="ignore")

    is_ascii = F.length(text) == F.octet_length(text)
    normalized_ascii = F.trim(
        F.regexp_replace(F.lower(text), repeated_spaces.pattern, " ")
    )
    return F.when(is_ascii, normalized_ascii).otherwise(
        normalize_udf(F.when(~is_ascii, text))
    )
