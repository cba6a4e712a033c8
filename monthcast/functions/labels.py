"""Label cleaning for the fact extract: missing labels and alternative vertical spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to a null or empty dimension value.
MISSING_LABEL = "NULL"

# Text a raw vertical must contain to belong to the insurance segment (case-sensitive).
INSURANCE_SEGMENT = "Insurance"

# Alternative vertical spellings and the canonical label each one folds into (exact match only).
VERTICAL_SPELLINGS = {
    "Auto Insurance": "Insurance, Auto",
    "Home Insurance": "Insurance, Home",
    "Motorcycle Insurance": "Insurance, Motorcycle",
    "Small Business Insurance": "Insurance, Small Business",
    "Health Insurance": "Insurance, Health",
    "Life Insurance": "Insurance, Life",
}


def label_missing(col: Column, label: str = MISSING_LABEL) -> Column:
    """Null or empty text becomes ``label``; whitespace is not trimmed."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(label))


def canonicalize_labels(col: Column, mapping: dict[str, str] = VERTICAL_SPELLINGS) -> Column:
    """Folds alternative spellings into one label by exact match; other values pass through."""
    targets: dict[str, list[str]] = {}
    for raw, canonical in mapping.items():
        targets.setdefault(canonical, []).append(raw)
    out = None
    for canonical, raws in targets.items():
        cond = col.isin(*raws)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return col if out is None else out.otherwise(col)


def clean_channel(col: Column) -> Column:
    return label_missing(col)


def clean_vertical(col: Column) -> Column:
    return label_missing(canonicalize_labels(col))
