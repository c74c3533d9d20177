"""Listing cleaning: label corrections, defaults, condition groups, price per GB, discount flag.

The rules are kept as Spark SQL expressions generated from :class:`CleaningRules`, so one
definition serves both the DataFrame API (``clean_listings``) and the SQL view
``cleaned_listings``. Cleaning is a single projection: no row is dropped, merged or
reordered, it never shuffles, and cleaning an already cleaned table changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import ident, sql_in_list, sql_string
from ..schema import DERIVED_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """Configuration of the cleaning rules; the defaults are the marketplace's own."""

    # Whole-value model name corrections (case-sensitive, untrimmed): wrong -> right.
    model_fixes: tuple[tuple[str, str], ...] = (("iPhone 12Pro Max", "iPhone 12 Pro Max"),)
    model_column: str = "model_family"
    # Numeric columns whose NULL (and NaN) become 0.
    zero_filled: tuple[str, ...] = (
        "storage_gb_numeric",
        "wasPrice",
        "price_discount_pct",
        "available",
        "sold",
    )
    # Text columns whose NULL becomes a fixed label.
    label_filled: tuple[tuple[str, str], ...] = (("us_state", "Unknown"),)
    # Condition labels of each condition group, matched exactly; anything else is the fallback.
    condition_groups: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("New / Open Box", ("New", "Open Box")),
        (
            "Refurbished",
            ("Excellent - Refurbished", "Very Good - Refurbished", "Good - Refurbished"),
        ),
        ("Used", ("Used",)),
    )
    fallback_group: str = "For Parts"
    condition_column: str = "condition"
    price_column: str = "price"
    storage_column: str = "storage_gb_numeric"
    was_price_column: str = "wasPrice"

    @property
    def group_names(self) -> tuple[str, ...]:
        return tuple(g for g, _ in self.condition_groups) + (self.fallback_group,)


DEFAULT_RULES = CleaningRules()

_FLOATING = (T.DoubleType, T.FloatType)


def _field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def model_fix_expr(rules: CleaningRules = DEFAULT_RULES) -> str:
    col = ident(rules.model_column)
    if not rules.model_fixes:
        return col
    whens = " ".join(
        f"WHEN {col} = {sql_string(bad)} THEN {sql_string(good)}" for bad, good in rules.model_fixes
    )
    return f"CASE {whens} ELSE {col} END"


def fill_expr(name: str, dtype: T.DataType | None, rules: CleaningRules = DEFAULT_RULES) -> str:
    """Expression that fills one defaulted column; NaN counts as missing in floating columns."""
    col = ident(name)
    labels = dict(rules.label_filled)
    if name in labels:
        return f"COALESCE({col}, {sql_string(labels[name])})"
    if isinstance(dtype, _FLOATING):
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN CAST(0 AS {dtype.simpleString().upper()}) ELSE {col} END"
    if dtype is None or isinstance(dtype, T.NumericType):
        return f"COALESCE({col}, 0)"
    return f"COALESCE({col}, '0')"


def condition_group_expr(rules: CleaningRules = DEFAULT_RULES) -> str:
    col = ident(rules.condition_column)
    whens = " ".join(
        f"WHEN {col} IN ({sql_in_list(labels)}) THEN {sql_string(group)}"
        for group, labels in rules.condition_groups
    )
    return f"CASE {whens} ELSE {sql_string(rules.fallback_group)} END"


def price_per_gb_expr(price: str, storage: str) -> str:
    """Price divided by storage as an exact decimal of the whole-cent price, half-up to 4 places.

    NULL unless storage is above 0; NULL price gives NULL and NaN price gives NaN.
    ``price`` and ``storage`` are SQL expressions (storage already filled).
    """
    exact = (
        f"CAST(round(try_cast(round(({price}) * 100) AS DECIMAL(20,0)) "
        f"/ (CAST(({storage}) AS DECIMAL(12,0)) * 100), 4) AS DOUBLE)"
    )
    return (
        f"CASE WHEN ({storage}) > 0 THEN "
        f"CASE WHEN isnan({price}) THEN ({price}) / ({storage}) ELSE {exact} END END"
    )


def is_discounted_expr(was_price: str) -> str:
    """True exactly when the (filled) previous price is above 0."""
    return f"COALESCE(({was_price}) > 0, false)"


def corrected_exprs(df_columns: dict[str, T.DataType], rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, str]]:
    """(name, expression) of every non-derived column after corrections and defaults."""
    filled = set(rules.zero_filled) | {n for n, _ in rules.label_filled}
    out = []
    for name, dtype in df_columns.items():
        if name in DERIVED_COLUMNS:
            continue
        if name == rules.model_column:
            out.append((name, model_fix_expr(rules)))
        elif name in filled:
            out.append((name, fill_expr(name, dtype, rules)))
        else:
            out.append((name, ident(name)))
    return out


def derived_exprs(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, str]]:
    """(name, expression) of the appended columns, over already corrected and filled columns."""
    return [
        ("condition_group", condition_group_expr(rules)),
        ("price_per_gb", price_per_gb_expr(ident(rules.price_column), ident(rules.storage_column))),
        ("is_discounted", is_discounted_expr(ident(rules.was_price_column))),
    ]


def _select(df: DataFrame, exprs: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.expr(e).alias(n) for n, e in exprs])


def fix_model_typo(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace the known wrong model names; every other value and column is unchanged."""
    exprs = [
        (n, model_fix_expr(rules) if n == rules.model_column else ident(n)) for n in df.columns
    ]
    return _select(df, exprs)


def fill_defaults(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fill NULL (and NaN) in the defaulted columns with 0 or their label."""
    types = _field_types(df)
    filled = set(rules.zero_filled) | {n for n, _ in rules.label_filled}
    exprs = [(n, fill_expr(n, types[n], rules) if n in filled else ident(n)) for n in df.columns]
    return _select(df, exprs)


def clean_listings(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean raw listings: every input column in order, corrected, then the three derived columns.

    Columns other than the known ones pass through unchanged; derived columns already
    present are recomputed, so the function is idempotent.
    """
    corrected = _select(df, corrected_exprs(_field_types(df), rules))
    return corrected.select(
        *[F.col(ident(c)) for c in corrected.columns],
        *[F.expr(e).alias(n) for n, e in derived_exprs(rules)],
    )


def cleaned_view_sql(source: str, columns: dict[str, T.DataType], rules: CleaningRules = DEFAULT_RULES) -> str:
    """SELECT statement that cleans the table or view named ``source``."""
    inner = ", ".join(f"{e} AS {ident(n)}" for n, e in corrected_exprs(columns, rules))
    kept = [n for n in columns if n not in DERIVED_COLUMNS]
    outer = ", ".join([ident(n) for n in kept] + [f"{e} AS {ident(n)}" for n, e in derived_exprs(rules)])
    return f"SELECT {outer} FROM (SELECT {inner} FROM {source}) AS corrected"


def register_cleaned_view(
    spark, source: str, view_name: str = "cleaned_listings", rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Register ``view_name`` as a SQL view that cleans ``source`` when it is queried."""
    columns = _field_types(spark.table(source))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {ident(view_name)} AS {cleaned_view_sql(source, columns, rules)}")
    return spark.table(view_name)


def condition_group(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each listing row's condition and its condition group."""
    return df.select(
        "listing_id", "scraped_at", rules.condition_column,
        F.expr(condition_group_expr(rules)).alias("condition_group"),
    )


def price_per_gb(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each listing row's price, storage as given and price per GB of the filled storage."""
    storage = fill_expr(rules.storage_column, _field_types(df)[rules.storage_column], rules)
    return df.select(
        "listing_id", "scraped_at", rules.price_column, rules.storage_column,
        F.expr(price_per_gb_expr(ident(rules.price_column), storage)).alias("price_per_gb"),
    )


def is_discounted(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each listing row's previous price as given and whether it counts as discounted."""
    was = fill_expr(rules.was_price_column, _field_types(df)[rules.was_price_column], rules)
    return df.select(
        "listing_id", "scraped_at", rules.was_price_column,
        F.expr(is_discounted_expr(was)).alias("is_discounted"),
    )


def cleaning_audit(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """How many raw rows each cleaning rule changes or decides, from one aggregate over the raw rows."""
    types = _field_types(df)
    known = [label for _, labels in rules.condition_groups for label in labels]
    cond = F.col(ident(rules.condition_column))
    storage = fill_expr(rules.storage_column, types[rules.storage_column], rules)
    was = fill_expr(rules.was_price_column, types[rules.was_price_column], rules)

    def missing(name: str):
        c = F.col(ident(name))
        return c.isNull() | F.isnan(c) if isinstance(types[name], _FLOATING) else c.isNull()

    zero_rules = {
        "storage_gb_numeric": "storage_filled",
        "wasPrice": "was_price_filled",
        "price_discount_pct": "discount_pct_filled",
        "available": "available_filled",
        "sold": "sold_filled",
    }
    counts = [
        ("typo_fixed", F.col(ident(rules.model_column)).isin([b for b, _ in rules.model_fixes])),
        *[(zero_rules.get(n, f"{n}_filled"), missing(n)) for n in rules.zero_filled],
        *[("state_filled" if n == "us_state" else f"{n}_filled", missing(n)) for n, _ in rules.label_filled],
        ("condition_catch_all", cond.isNull() | ~cond.isin(known)),
        ("price_per_gb_null", F.expr(price_per_gb_expr(ident(rules.price_column), storage)).isNull()),
        ("discounted", F.expr(is_discounted_expr(was))),
    ]
    agg = df.agg(
        F.count(F.lit(1)).alias("rows_total"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"r{i}") for i, (_, c) in enumerate(counts)],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("rows_affected")) for i, (name, _) in enumerate(counts)]
    )
    return agg.select(F.inline(rows), F.col("rows_total")).select(
        "rule", F.col("rows_affected").cast("long"), F.col("rows_total").cast("long")
    )
