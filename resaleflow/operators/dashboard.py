"""Dashboard panels: all figures of a slice, the slice cube, and answers to logged requests.

Listings are aggregated once to the fine grain (model, state, condition group) with the
additive measures; every slice, panel and request is answered from rollups of that small
table, never by rescanning or cross-joining listing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import MEASURES, finish, measure_aggs, rollup_aggs
from ..functions.labels import floored_thousands_label, money_label, thousands_label
from .slicing import ALL, request_key, slice_listings

_KEYS = ("model_family", "us_state", "condition_group")
#: Requests of one slice are answered in up to that many tasks, each with its own copy of the slice's rows.
COPIES = 16


def fine_measures(df: DataFrame) -> DataFrame:
    """Additive measures per (model, state, condition group): one partial-aggregated shuffle."""
    return df.groupBy(*_KEYS).agg(*measure_aggs())


def _str_null() -> Column:
    return F.lit(None).cast("string")


def dashboard_dataset(df: DataFrame, model: str | None = ALL, state: str | None = ALL) -> DataFrame:
    """Panels total, model, condition and state of one slice, as rows (panel, label, figures).

    The total row is always present (zeros for an empty slice); breakdown rows exist
    only for values present in the slice, and each breakdown sums to the total.
    """
    fine = fine_measures(slice_listings(df, model, state))
    total = fine.agg(*rollup_aggs()).select(F.lit("total").alias("panel"), _str_null().alias("label"), *MEASURES)
    sets = fine.groupingSets([["model_family"], ["condition_group"], ["us_state"]], *_KEYS).agg(
        *rollup_aggs(),
        F.grouping("model_family").alias("g_model"),
        F.grouping("condition_group").alias("g_cond"),
        F.grouping("us_state").alias("g_state"),
    )
    panel = (
        F.when(F.col("g_model") == 0, F.lit("model"))
        .when(F.col("g_cond") == 0, F.lit("condition"))
        .otherwise(F.lit("state"))
    )
    label = (
        F.when(F.col("g_model") == 0, F.col("model_family"))
        .when(F.col("g_cond") == 0, F.col("condition_group"))
        .otherwise(F.col("us_state"))
    )
    breakdowns = (
        sets.select(panel.alias("panel"), label.alias("label"), *MEASURES)
        .where(~((F.col("panel") == "model") & F.col("label").isNull()))
    )
    return finish(total.unionByName(breakdowns), "panel", "label")


def _cube(fine: DataFrame) -> DataFrame:
    """All eight rollups of the fine measures, with grouping flags."""
    return fine.cube(*_KEYS).agg(
        *rollup_aggs(),
        F.grouping("model_family").alias("g_model"),
        F.grouping("us_state").alias("g_state"),
        F.grouping("condition_group").alias("g_cond"),
    ).where(~((F.col("g_model") == 0) & F.col("model_family").isNull()))


def slice_kpi_cube(df: DataFrame) -> DataFrame:
    """Headline figures of every requestable slice: (model|All, state|All) with rows, plus (All, All)."""
    fine = df.groupBy("model_family", "us_state").agg(*measure_aggs())
    everything = fine.agg(*rollup_aggs()).select(F.lit(ALL).alias("model"), F.lit(ALL).alias("state"), *MEASURES)
    sets = fine.groupingSets([["model_family", "us_state"], ["model_family"], ["us_state"]], "model_family", "us_state").agg(
        *rollup_aggs(),
        F.grouping("model_family").alias("g_model"),
        F.grouping("us_state").alias("g_state"),
    )
    keyed = sets.where(~((F.col("g_model") == 0) & F.col("model_family").isNull())).select(
        F.when(F.col("g_model") == 1, F.lit(ALL)).otherwise(F.col("model_family")).alias("model"),
        F.when(F.col("g_state") == 1, F.lit(ALL)).otherwise(F.col("us_state")).alias("state"),
        *MEASURES,
    )
    return finish(everything.unionByName(keyed), "model", "state")


def _slice_panels(df: DataFrame) -> DataFrame:
    """Every panel row of every possible slice, keyed by the slice's filter keys.

    ``mk``/``sk`` are NULL when the slice's model/state filter is off. A breakdown row
    of value x serves both the slice filtered to x and the slice with that filter off.
    All rows come from one pass over the rollup: each rollup row generates the panel
    rows it serves, so the listings are scanned and shuffled once.
    """
    cube = _cube(fine_measures(df))
    g_model, g_state, g_cond = (F.col("g_model") == 0), (F.col("g_state") == 0), (F.col("g_cond") == 0)
    mk = F.when(g_model, F.col("model_family"))
    sk = F.when(g_state, F.col("us_state"))
    none = _str_null()

    def row(when: Column, panel: str, label: Column, mkey: Column, skey: Column) -> Column:
        return F.struct(
            when.alias("keep"), mkey.alias("mk"), skey.alias("sk"), F.lit(panel).alias("panel"), label.alias("label")
        )

    rolled = ~g_cond
    rows = F.array(
        row(rolled, "total", none, mk, sk),
        row(g_cond, "condition", F.col("condition_group"), mk, sk),
        row(rolled & g_model, "model", F.col("model_family"), F.col("model_family"), sk),
        row(rolled & g_model, "model", F.col("model_family"), none, sk),
        row(rolled & g_state, "state", F.col("us_state"), mk, F.col("us_state")),
        row(rolled & g_state, "state", F.col("us_state"), mk, none),
    )
    return cube.select(F.inline(F.filter(rows, lambda r: r["keep"])), *MEASURES).drop("keep")


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        request_key(F.col("model")).alias("req_mk"),
        request_key(F.col("state")).alias("req_sk"),
    )


def _match(requests: DataFrame, panels: DataFrame, how: str) -> DataFrame:
    requests = requests.withColumn("req_copy", F.pmod(F.xxhash64("request_id"), F.lit(COPIES)).cast("int"))
    panels = panels.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    same_slice = requests["req_mk"].eqNullSafe(panels["mk"]) & requests["req_sk"].eqNullSafe(panels["sk"])
    return requests.join(panels, same_slice & (requests["req_copy"] == panels["copy"]), how)


def dashboard_for_requests(requests: DataFrame, df: DataFrame) -> DataFrame:
    """All panel rows of each logged request's slice; an unseen filter value gives the zero total row.

    The panel table is small (bounded by distinct model/state/group combinations). One
    left equi-join on the two filter keys attaches it to the requests: Spark broadcasts
    the panels when their measured size allows and otherwise shuffles; the requests of a hot
    slice, such as the unfiltered page, are then spread over several tasks. A request that matches nothing keeps one row, its
    zero total.
    """
    joined = _match(_request_keys(requests), _slice_panels(df), "left")
    return finish(
        joined.select(
            "request_id",
            F.coalesce(F.col("panel"), F.lit("total")).alias("panel"),
            F.col("label"),
            *MEASURES,
        ),
        "request_id", "panel", "label",
    )


def kpi_cards_for_requests(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Headline figures and card text of each logged request's slice; zeros for an unseen value."""
    totals = _slice_panels(df).where(F.col("panel") == "total")
    figures = finish(_match(_request_keys(requests), totals, "left"), "request_id")
    return figures.select(
        "request_id", "listings", "avg_price", "sum_sold",
        thousands_label(F.col("listings")).alias("total_label"),
        money_label(F.col("avg_price")).alias("avg_price_label"),
        floored_thousands_label(F.col("sum_sold")).alias("sum_sold_label"),
    )
