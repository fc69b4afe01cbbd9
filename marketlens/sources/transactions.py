"""Bind raw purchase rows as transactions for customer scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timeparse import parse_transaction_time


def clean_transactions(
    purchases: DataFrame,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
) -> DataFrame:
    """Parse the transaction date and drop rows with no customer or no valid date.

    Accepted text layouts are ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` and
    ``YYYY-MM-DDTHH:MM:SSZ``, all UTC; anything else (blanks, words, impossible
    dates) is unparseable.  Timestamps keep their instant, fractions of a second included;
    dates and timestamps without a zone count as UTC.  Every other column and every other row is kept as is,
    duplicates and null, zero or negative amounts included.
    """
    kind, value = purchases.schema[date_col].dataType, F.col(date_col)
    if isinstance(kind, T.TimestampNTZType):
        value = F.convert_timezone(F.lit("UTC"), F.current_timezone(), value).cast("timestamp")
    elif not isinstance(kind, T.TimestampType):
        value = parse_transaction_time(value.cast("string"))
    parsed = purchases.withColumn(date_col, value)
    return parsed.filter(F.col(customer_col).isNotNull() & F.col(date_col).isNotNull())
