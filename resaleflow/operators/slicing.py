"""Dashboard slices: an optional model filter and an optional state filter over cleaned listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter value that switches a filter off.
ALL = "All"


def filter_active(value: str | None) -> bool:
    return value is not None and value != ALL


def filter_by_model(df: DataFrame, model: str) -> DataFrame:
    """Rows whose model_family equals ``model`` exactly."""
    return df.where(F.col("model_family") == F.lit(model))


def filter_by_state(df: DataFrame, state: str) -> DataFrame:
    """Rows whose us_state equals ``state`` exactly; ``Unknown`` selects filled states."""
    return df.where(F.col("us_state") == F.lit(state))


def slice_predicate(model: str | None = ALL, state: str | None = ALL) -> Column | None:
    """Conjunction of the active filters only, or None when both are off."""
    preds = []
    if filter_active(model):
        preds.append(F.col("model_family") == F.lit(model))
    if filter_active(state):
        preds.append(F.col("us_state") == F.lit(state))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def slice_listings(df: DataFrame, model: str | None = ALL, state: str | None = ALL) -> DataFrame:
    """Cleaned rows meeting every active filter; NULL or ``All`` switches a filter off."""
    pred = slice_predicate(model, state)
    return df if pred is None else df.where(pred)


def request_key(value: Column) -> Column:
    """Join key of a logged filter value: NULL when the filter is off, else the value."""
    return F.when(value.isNull() | (value == F.lit(ALL)), F.lit(None).cast("string")).otherwise(value)


def raw_slice_predicate(model: str | None = ALL, state: str | None = ALL, rules=None) -> Column | None:
    """The slice filter restated on raw columns, so it can be pushed into the file scan.

    Cleaning only maps whole model values and fills NULL states, so a cleaned value has
    a known set of raw values: ``Unknown`` is NULL or ``Unknown`` as exported, and a
    corrected model is its own value or any value corrected to it. Applying this before
    cleaning selects exactly the rows the cleaned filter selects.
    """
    from .cleaning import DEFAULT_RULES

    rules = DEFAULT_RULES if rules is None else rules
    preds = []
    if filter_active(model):
        fixes = dict(rules.model_fixes)
        raw_values = [bad for bad, good in rules.model_fixes if good == model]
        if model not in fixes:
            raw_values.append(model)
        col = F.col(rules.model_column)
        preds.append(col.isin(raw_values) if raw_values else F.lit(False))
    if filter_active(state):
        labels = dict(rules.label_filled)
        col = F.col("us_state")
        preds.append((col == F.lit(state)) | col.isNull() if labels.get("us_state") == state else col == F.lit(state))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def slice_raw_listings(raw: DataFrame, model: str | None = ALL, state: str | None = ALL, rules=None) -> DataFrame:
    """Cleaned rows of one slice, filtering the raw rows first so the filter reaches the scan."""
    from .cleaning import DEFAULT_RULES, clean_listings

    rules = DEFAULT_RULES if rules is None else rules
    pred = raw_slice_predicate(model, state, rules)
    pre = raw if pred is None else raw.where(pred)
    return slice_listings(clean_listings(pre, rules), model, state)
