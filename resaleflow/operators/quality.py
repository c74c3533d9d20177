"""Data-quality rules as Spark jobs that return result rows.

A rule suite is evaluated in one aggregate for the raw listings and one for their cleaned form,
to which each rule contributes a few counters. Schema rules are answered from the columns
that the listings came with.
Every result row is ``(check_name, target, observed, expected, passed)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import ident
from ..schema import RAW_SCHEMA
from .cleaning import DEFAULT_RULES, CleaningRules, clean_listings

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("observed", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

KINDS = ("row_count", "column_count", "required_columns", "not_null", "forbidden_value", "range", "value_set")
# Kinds that judge each row by itself.
ROW_KINDS = ("not_null", "forbidden_value", "range", "value_set")


@dataclass(frozen=True)
class Rule:
    """One quality rule. ``expected_count`` None for row_count means: equal to the raw row count."""

    name: str
    kind: str
    target: str
    column: str | None = None
    lo: float | None = None
    hi: float | None = None
    expected_count: int | None = None
    expected_values: tuple[str, ...] | None = None



@dataclass(frozen=True)
class Target:
    """A table a rule can check: the frame it is aggregated in, column access and its columns."""

    frame: DataFrame
    column: Callable[[str], Column]
    columns: tuple[str, ...]
    schema: T.StructType
    missing: tuple[str, ...] = ()


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Read a rule suite table (a handful of configuration rows) into rule objects."""
    out = []
    for r in rules_df.orderBy("rule_name").collect():
        values = r["expected_values"]
        out.append(
            Rule(
                name=r["rule_name"], kind=r["check_kind"], target=r["target"], column=r["column_name"],
                lo=r["lo"], hi=r["hi"],
                expected_count=None if r["expected_count"] is None else int(r["expected_count"]),
                expected_values=None if values is None else tuple(values),
            )
        )
    return out


def listing_targets(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, clean: Callable[[DataFrame, CleaningRules], DataFrame] = clean_listings
) -> dict[str, Target]:
    """Targets ``raw``, the listings with the columns they came with, and ``cleaned``, what ``clean`` makes of them.

    Each is counted on its own frame, so that rows lost in cleaning show. If listings lack a
    column that cleaning needs, every rule on ``cleaned`` fails and names it.
    """
    by_name = lambda c: F.col(ident(c))
    found = Target(raw, by_name, tuple(raw.columns), raw.schema)
    missing = tuple(c for c in RAW_SCHEMA.names if c not in raw.columns)
    if missing:
        return {"raw": found, "cleaned": Target(raw, by_name, (), raw.schema, missing)}
    cleaned = clean(raw, rules)
    return {"raw": found, "cleaned": Target(cleaned, by_name, tuple(cleaned.columns), cleaned.schema)}


def _digits(c: Column) -> Column:
    return c.cast("long").cast("string")


def _lit_result(rule: Rule, observed: str, expected: str, passed: bool) -> Column:
    return F.struct(
        F.lit(rule.name).alias("check_name"), F.lit(rule.target).alias("target"),
        F.lit(observed).alias("observed"), F.lit(expected).alias("expected"), F.lit(passed).alias("passed"),
    )


def _result(rule: Rule, observed: Column, expected: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(rule.name).alias("check_name"), F.lit(rule.target).alias("target"),
        observed.cast("string").alias("observed"), expected.cast("string").alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _is_floating(schema: T.StructType, column: str) -> bool:
    return isinstance(schema[column].dataType, (T.DoubleType, T.FloatType))


class _Plan:
    """Collects aggregate counters per frame and the result expressions that read them."""

    def __init__(self):
        self.aggs: dict[int, list[Column]] = {}
        self.frames: dict[int, DataFrame] = {}
        self.n = 0

    def counter(self, frame: DataFrame, expr: Column) -> Column:
        key = id(frame)
        self.frames[key] = frame
        name = f"m{self.n}"
        self.n += 1
        self.aggs.setdefault(key, []).append(expr.alias(name))
        return F.col(name)


def evaluate(rules: Sequence[Rule], targets: dict[str, Target], baseline: str = "raw") -> DataFrame:
    """Evaluate rules against their targets; one aggregate per distinct frame, rows in rule order."""
    plan = _Plan()
    results: list[Column] = []
    row_counts: dict[str, Column] = {}

    def row_count(target: str) -> Column:
        if target not in row_counts:
            row_counts[target] = plan.counter(targets[target].frame, F.count(F.lit(1)))
        return row_counts[target]

    for rule in rules:
        if rule.target not in targets:
            results.append(_lit_result(rule, f"unknown target {rule.target}", "one of " + ", ".join(targets), False))
            continue
        t = targets[rule.target]
        if t.missing:
            results.append(_lit_result(rule, "columns missing: " + ", ".join(t.missing), "all columns that cleaning needs", False))
            continue
        if rule.kind not in KINDS:
            results.append(_lit_result(rule, f"unknown check kind {rule.kind}", "one of " + ", ".join(KINDS), False))
            continue
        if rule.kind == "column_count":
            n = len(t.columns)
            results.append(_lit_result(rule, str(n), str(rule.expected_count), n == rule.expected_count))
            continue
        if rule.kind == "required_columns":
            wanted = list(rule.expected_values or ())
            missing = [c for c in wanted if c not in t.columns]
            observed = "all present" if not missing else "missing: " + ", ".join(missing)
            results.append(_lit_result(rule, observed, ", ".join(wanted), not missing))
            continue
        if rule.kind == "row_count":
            observed = row_count(rule.target)
            expected = F.lit(rule.expected_count) if rule.expected_count is not None else row_count(baseline)
            results.append(_result(rule, _digits(observed), _digits(expected), observed == expected))
            continue
        if rule.column not in t.columns:
            results.append(_lit_result(rule, f"column {rule.column} missing", "column present", False))
            continue
        c = t.column(rule.column)
        if rule.kind == "not_null":
            nulls = plan.counter(t.frame, F.count_if(_breaks(rule, t)))
            results.append(_result(rule, _digits(nulls), F.lit("0"), nulls == 0))
        elif rule.kind == "forbidden_value":
            hits = plan.counter(t.frame, F.count_if(_breaks(rule, t)))
            results.append(_result(rule, _digits(hits), F.lit("0"), hits == 0))
        elif rule.kind == "range":
            results.append(_range_result(plan, rule, t, c))
        elif rule.kind == "value_set":
            results.append(_value_set_result(plan, rule, t, c))

    # Each frame gives one row of counters; together they are one row again.
    rows = [plan.frames[key].agg(*aggs) for key, aggs in plan.aggs.items()]
    if not rows:
        one_row = targets[baseline].frame.sparkSession.range(1)
    elif len(rows) == 1:
        one_row = rows[0]
    else:
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
        one_row = both.agg(*[F.max(c).alias(c) for c in both.columns])
    return one_row.select(F.inline(F.array(*results)))


def _breaks(rule: Rule, t: Target) -> Column:
    """Whether a row breaks a rule of one of ``ROW_KINDS``."""
    c = t.column(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "forbidden_value":
        return c.isin(list(rule.expected_values or ()))
    if rule.kind == "value_set":
        return c.isNull() | ~c.isin(list(rule.expected_values or ()))
    nan = F.isnan(c) if _is_floating(t.schema, rule.column) else F.lit(False)
    return c.isNotNull() & (nan | (c < F.lit(rule.lo)) | (c > F.lit(rule.hi)))


def _range_result(plan: _Plan, rule: Rule, t: Target, c: Column) -> Column:
    nan = F.isnan(c) if _is_floating(t.schema, rule.column) else F.lit(False)
    present = plan.counter(t.frame, F.count(c))
    bad = plan.counter(t.frame, F.count_if(_breaks(rule, t)))
    valid = F.when(~nan, c)
    lo = plan.counter(t.frame, F.min(valid))
    hi = plan.counter(t.frame, F.max(valid))
    observed = F.concat_ws(
        ", ",
        F.concat(F.lit("min="), F.coalesce(lo.cast("string"), F.lit("NULL"))),
        F.concat(F.lit("max="), F.coalesce(hi.cast("string"), F.lit("NULL"))),
        F.concat(F.lit("non_null="), _digits(present)),
        F.concat(F.lit("outside="), _digits(bad)),
    )
    expected = F.lit(f"{rule.lo} <= {rule.column} <= {rule.hi}, at least one value")
    return _result(rule, observed, expected, (present > 0) & (bad == 0))


def _value_set_result(plan: _Plan, rule: Rule, t: Target, c: Column) -> Column:
    values = list(rule.expected_values or ())
    nulls = plan.counter(t.frame, F.count_if(c.isNull()))
    extra = plan.counter(t.frame, F.count_if(c.isNotNull() & ~c.isin(values)))
    seen = [plan.counter(t.frame, F.count_if(c == F.lit(v))) for v in values]
    present = F.concat_ws(", ", *[F.when(s > 0, F.lit(v)) for v, s in zip(values, seen)])
    observed = F.concat(
        F.lit("present: "), present,
        F.lit("; other rows: "), _digits(extra), F.lit("; NULL rows: "), _digits(nulls),
    )
    all_seen = F.lit(True)
    for s in seen:
        all_seen = all_seen & (s > 0)
    return _result(rule, observed, F.lit("exactly: " + ", ".join(values)), all_seen & (extra == 0) & (nulls == 0))


def rule_violations(raw: DataFrame, rules: Sequence[Rule], cleaning: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The listing rows that break a rule on single rows, once for each such rule; other kinds of rule give none.

    Each target is read once, whatever the number of rules. Rules on columns that a target lacks
    give no rows, as :func:`quality_report` fails them for the whole table.
    """
    place = ("listing_id", "scraped_at", "export_file")
    found = []
    for name, target in listing_targets(raw, cleaning).items():
        own = [r for r in rules if r.target == name and r.kind in ROW_KINDS and r.column in target.columns]
        broken = [
            F.when(_breaks(r, target), F.struct(F.lit(r.name).alias("rule_name"), F.lit(name).alias("target"), F.lit(r.column).alias("column_name")))
            for r in own
        ]
        # Without rules the array is empty, and so is the result.
        none = F.array().cast("array<struct<rule_name:string,target:string,column_name:string>>")
        found.append(target.frame.select(F.inline(F.array_compact(F.array(*broken)) if broken else none), *place))
    return reduce(DataFrame.unionByName, found)


def quality_report(raw: DataFrame, rules: Sequence[Rule], cleaning: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Run a rule suite against the raw listings and their cleaned form, with one aggregate for each."""
    return evaluate(rules, listing_targets(raw, cleaning))


# Presets for the individual checks of the cleaning job.
PRICE_BOUNDS = (50.0, 6000.0)
RAW_COLUMN_COUNT = 16
CLEANED_COLUMN_COUNT = 19


def check_row_count(raw: DataFrame) -> DataFrame:
    """Cleaning kept every row: cleaned row count equals the raw row count."""
    return quality_report(raw, [Rule("row_count", "row_count", "cleaned")])


def check_schema(raw: DataFrame) -> DataFrame:
    """Column counts of raw and cleaned listings, and the derived columns exist."""
    return quality_report(
        raw,
        [
            Rule("column_count", "column_count", "raw", expected_count=RAW_COLUMN_COUNT),
            Rule("column_count", "column_count", "cleaned", expected_count=CLEANED_COLUMN_COUNT),
            Rule("required_columns", "required_columns", "cleaned", expected_values=("condition_group", "price_per_gb", "is_discounted")),
        ],
    )


def check_not_null(raw: DataFrame) -> DataFrame:
    """Raw prices and cleaned condition groups are never NULL."""
    return quality_report(
        raw,
        [
            Rule("not_null:price", "not_null", "raw", column="price"),
            Rule("not_null:condition_group", "not_null", "cleaned", column="condition_group"),
        ],
    )


def check_forbidden_value(raw: DataFrame, cleaning: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The known model typo occurs in raw listings and no longer after cleaning."""
    typos = tuple(bad for bad, _ in cleaning.model_fixes)
    return quality_report(
        raw,
        [
            Rule("forbidden:model_family", "forbidden_value", "raw", column="model_family", expected_values=typos),
            Rule("forbidden:model_family", "forbidden_value", "cleaned", column="model_family", expected_values=typos),
        ],
        cleaning,
    )


def check_range(raw: DataFrame, lo: float = PRICE_BOUNDS[0], hi: float = PRICE_BOUNDS[1]) -> DataFrame:
    """Cleaned prices lie within the bounds; NaN is outside and an empty table fails."""
    return quality_report(raw, [Rule("range:price", "range", "cleaned", column="price", lo=lo, hi=hi)])


def check_value_set(raw: DataFrame, cleaning: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned condition groups are exactly the expected groups."""
    return quality_report(
        raw,
        [Rule("value_set:condition_group", "value_set", "cleaned", column="condition_group", expected_values=cleaning.group_names)],
        cleaning,
    )
