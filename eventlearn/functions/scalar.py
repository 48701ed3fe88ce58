"""Scalar column functions shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of every shuffle and fit in the pipeline.
SEED = 2016
# Number of folds of the cross-validation.
N_FOLDS = 5


def log_count(n: Column | str) -> Column:
    """Damp a count as log2(1 + n); base 2, not the natural log1p."""
    c = F.col(n) if isinstance(n, str) else n
    return F.log2(F.lit(1.0) + c.cast("double"))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the columns.

    The same seed and values give the same number on every executor and in
    every run, so samples and shuffles do not depend on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # keep the low 53 bits: exact in a double, uniform over [0, 2^53)
    low = F.pmod(h, F.lit(1 << 53))
    return low.cast("double") / F.lit(float(1 << 53))


# Template column spelling of group names: 'F18-' <-> 'f18_under',
# 'F45+' <-> 'f45_over', 'F25-29' <-> 'f25_29'; likewise for 'M'.
_UNDER = "_under"
_OVER = "_over"


def class_column_to_group(name: str) -> str:
    """Template class column name -> group name."""
    if not name:
        raise ValueError("empty class column name")
    head, rest = name[0].upper(), name[1:]
    if rest.endswith(_UNDER):
        return head + rest[: -len(_UNDER)] + "-"
    if rest.endswith(_OVER):
        return head + rest[: -len(_OVER)] + "+"
    return head + rest.replace("_", "-")


def group_to_class_column(group: str) -> str:
    """Group name -> template class column name."""
    if not group:
        raise ValueError("empty group name")
    head, rest = group[0].lower(), group[1:]
    if rest.endswith("-"):
        return head + rest[:-1] + _UNDER
    if rest.endswith("+"):
        return head + rest[:-1] + _OVER
    return head + rest.replace("-", "_")


# Age bands of the target groups: upper bound (inclusive) and band suffix.
AGE_BANDS = [(18, "18-"), (24, "19-24"), (29, "25-29"), (34, "30-34"), (44, "35-44")]
AGE_BAND_OVER = "45+"


def expected_group(gender: Column | str, age: Column | str) -> Column:
    """The group implied by gender and age; null unless gender is exactly M or F."""
    g = F.col(gender) if isinstance(gender, str) else gender
    a = F.col(age) if isinstance(age, str) else age
    band = F.when(a.isNull(), F.lit(None))
    for upper, suffix in AGE_BANDS:
        band = band.when(a <= upper, F.lit(suffix))
    band = band.otherwise(F.lit(AGE_BAND_OVER))
    return F.when(g.isin("M", "F") & a.isNotNull(), F.concat(g, band))


def safe_identifier(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", text)
