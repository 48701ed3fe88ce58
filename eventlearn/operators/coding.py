"""Replace values by their dictionary codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What happens to a value that a dictionary doesn't know: the job fails and names it, or the value is left out.
ERROR, SKIP = "error", "skip"


def check_unknown(unknown: str) -> str:
    if unknown not in (ERROR, SKIP):
        raise ValueError(f"unknown values can be '{ERROR}' or '{SKIP}', not '{unknown}'")
    return unknown


def known_or_fail(code: Column, kind: Column, value: Column) -> Column:
    """``code``, or a failure of the job that names the value if there is none."""
    message = F.concat(F.lit("no code for "), kind, F.lit(" "), value.cast("string"))
    return F.when(code.isNull(), F.raise_error(message)).otherwise(code)


def apply_codes(rows: DataFrame, codes: DataFrame, value: str, unknown: str = ERROR) -> DataFrame:
    """``rows`` with the ``code`` of column ``value``; rows where it is null are left out.

    By default a value without a code fails the job as soon as its code is read, so a dictionary that doesn't
    fit the data never goes unnoticed.  With ``unknown="skip"`` such rows are left out.
    """
    named = rows.where(F.col(value).isNotNull())
    if check_unknown(unknown) == SKIP:
        return named.join(codes, value)
    coded = named.join(codes, value, "left")
    return coded.withColumn("code", known_or_fail(F.col("code"), F.lit(value), F.col(value)))
