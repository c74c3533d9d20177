"""Dashboard figures as they stood at any time in the past.

Each scrape of a listing holds from its own time until the listing's next scrape. So the inventory
changes by what a scrape adds when it comes and takes away when it is replaced, and its figures
at some time are the sums of all changes up to then. Time is cut into periods of about as many
requests or scrapes each. What the inventory holds when a period begins is summed up first, and then
each period is gone through by itself, change by change, with the sums of all slices at hand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import MEASURES, finish, rollup_aggs
from ..functions.money import to_cents
from .cleaning import clean_listings
from .slicing import request_key

_KEYS = ("model_family", "us_state", "condition_group")
#: No period has more than about this part of all requests or of all scrapes.
PERIODS = 64
#: Answers are handed on when they have this many rows.
ROWS_AT_ONCE = 50_000


def inventory_changes(raw: DataFrame) -> DataFrame:
    """What each scrape adds to the inventory's figures, and takes away ``at`` the next scrape of its listing.

    Rows equal in listing_id and scraped_at are copies of one scrape; those without a time never count.
    """
    # Copies and later scrapes of a listing meet in one shuffle.
    cleaned = clean_listings(raw.where("scraped_at is not null")).select("listing_id", "scraped_at", *_KEYS, "price", "sold").repartition("listing_id")
    cents = to_cents(F.col("price"))
    kept = F.struct(
        *_KEYS, F.lit(1).cast("long").alias("listings"), F.when(cents.isNotNull(), 1).otherwise(0).cast("long").alias("price_n"),
        F.coalesce(cents, F.lit(0)).alias("price_cents"), F.coalesce(F.col("sold").cast("long"), F.lit(0)).alias("units_sold"),
    )
    scrapes = cleaned.groupBy("listing_id", "scraped_at").agg(F.first(kept).alias("row"))
    until = F.lead("scraped_at").over(Window.partitionBy("listing_id").orderBy("scraped_at"))
    steps = F.array(F.struct(F.col("scraped_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    moved = scrapes.withColumn("until", until).select("row", F.inline(steps)).where("at is not null")
    return moved.select("at", *[F.col(f"row.{k}") for k in _KEYS], *[(F.col(f"row.{m}") * F.col("sign")).alias(m) for m in MEASURES])


def _period_starts(*times: DataFrame) -> list[int]:
    """Times, in microseconds, that cut the rows of each one-column frame into ``PERIODS`` parts of about the same size."""
    parts = [i / PERIODS for i in range(1, PERIODS)]
    found = [frame.agg(F.percentile_approx(F.unix_micros(frame.columns[0]), parts)).first()[0] for frame in times]
    return sorted({start for starts in found for start in starts or ()})


def _period(at: Column, starts: list[int], first: int = 0) -> Column:
    """The number of the period that a time in microseconds lies in, found by halving."""
    if not starts:
        return F.lit(first)
    half = len(starts) // 2
    return F.when(at < starts[half], _period(at, starts[:half], first)).otherwise(_period(at, starts[half + 1 :], first + half + 1))


def _held_at_start(changes: DataFrame, periods: int) -> DataFrame:
    """The inventory's measures at the start of each period, by model, state and condition group."""
    moved = changes.where(F.col("period") < periods - 1).groupBy(*_KEYS, "period").agg(*rollup_aggs())
    order = Window.partitionBy(*_KEYS).orderBy("period")
    held = moved.select(*_KEYS, *[F.sum(m).over(order).alias(m) for m in MEASURES], (F.col("period") + 1).alias("since"), F.lead("period", 1, periods - 1).over(order).alias("until"))
    return held.where("listings <> 0").select(F.explode(F.sequence("since", "until")).alias("period"), *_KEYS, *MEASURES)


class _Slices:
    """The inventory's measures for every slice and condition group in it, kept up to date change by change.

    A cell holds the sums of one model, state and condition group, each of which may be None for all.
    A cell's measures lie side by side in ``sums``; the first cell is a spare one that is never read.
    """

    def __init__(self) -> None:
        self.sums = np.zeros(1024 * len(MEASURES), np.int64)
        self.cells: dict[tuple | None, int] = {None: 0}
        self.panel_rows = {("total", None): 0}
        self.dashboards: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        self.arrays: dict[tuple, np.ndarray] = {}
        self.places: dict[tuple, int] = {}
        self.targets = np.zeros((0, 8 * len(MEASURES)), np.int64)

    def _cell(self, model: str | None, state: str | None, group: str | None) -> int:
        """The cell's number; a new cell is put on the dashboards that show it."""
        if (cell := self.cells.get((model, state, group))) is not None:
            return cell
        cell = self.cells[model, state, group] = len(self.cells)
        if len(self.cells) * len(MEASURES) > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        if group is not None:
            shown = [(model, state, "condition", group)]
        else:
            shown = [(model, state, "total", None)]
            shown += [(m, state, "model", model) for m in (model, None) if model is not None]
            shown += [(model, s, "state", state) for s in (state, None) if state is not None]
        for m, s, *row in shown:
            self.dashboards[m, s].append((self.panel_rows.setdefault(tuple(row), len(self.panel_rows)), cell))
            self.arrays.pop((m, s), None)
        return cell

    def _targets(self, keys: list[tuple]) -> np.ndarray:
        """For each change's model, state and condition group, where in ``sums`` its measures are added."""
        new = [key for key in dict.fromkeys(keys) if key not in self.places]
        if new:
            cells = [sorted({self._cell(*c) for c in product(*((k, None) for k in key))}) for key in new]
            cells = np.array([c + [0] * (8 - len(c)) for c in cells])
            added = (cells[:, :, None] * len(MEASURES) + np.arange(len(MEASURES))).reshape(len(new), -1)
            self.places.update(zip(new, range(len(self.targets), len(self.targets) + len(new))))
            self.targets = np.concatenate([self.targets, added])
        return self.targets[[self.places[key] for key in keys]]

    def dashboard(self, model: str | None, state: str | None) -> tuple[np.ndarray, np.ndarray]:
        """(panel rows, measures) of a slice as it is now; the total is there even if the slice is empty."""
        if (shown := self.arrays.get((model, state))) is None:
            self._cell(model, state, None)
            shown = self.arrays[model, state] = np.array(self.dashboards[model, state]).T
        rows, cells = shown
        figures = self.sums.reshape(-1, len(MEASURES))[cells]
        kept = (figures[:, 0] > 0) | (rows == 0)
        return rows[kept], figures[kept]

    def answers(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Take in the changes of a batch by turns with answering its requests."""
        keys = list(zip(*(batch[k].to_numpy(zero_copy_only=False).tolist() for k in _KEYS), strict=True))
        asked = batch["asked"].to_numpy(zero_copy_only=False)
        ids = batch["request_id"]
        targets = np.zeros((len(keys), self.targets.shape[1]), np.int64)
        targets[~asked] = self._targets([key for key, is_asked in zip(keys, asked.tolist(), strict=True) if not is_asked])
        amounts = np.tile(np.stack([batch[m].to_numpy() for m in MEASURES], axis=1), 8)
        done, found, size = 0, [], 0
        for at in [*np.flatnonzero(asked).tolist(), len(keys)]:
            if done < at:
                np.add.at(self.sums, targets[done:at].ravel(), amounts[done:at].ravel())
            done = at + 1
            if at < len(keys):
                found.append((at, *self.dashboard(*keys[at][:2])))
                size += len(found[-1][1])
            if found and (size >= ROWS_AT_ONCE or at == len(keys)):
                places, rows, figures = zip(*found, strict=True)
                panels, labels = (pa.array(names, pa.string()) for names in zip(*self.panel_rows, strict=True))
                places, rows, figures = np.repeat(places, [len(r) for r in rows]), np.concatenate(rows), np.concatenate(figures)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(places)), panels.take(pa.array(rows)), labels.take(pa.array(rows)), *map(pa.array, figures.T.copy())], ["request_id", "panel", "label", *MEASURES])
                found, size = [], 0


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dashboards of the requests among rows sorted by period and time."""
    slices, period = _Slices(), None
    for batch in batches:
        periods = batch["period"].to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(periods)) + 1).tolist(), len(periods)]):
            if start < end and periods[start] != period:
                period = periods[start]
                slices.sums[:] = 0
            yield from slices.answers(batch.slice(start, end - start))


def dashboard_as_of_requests(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Each logged request's dashboard, from the scrapes that there were when it was made.

    A listing counts by its latest scrape up to that time, the time itself included. Rows and
    figures are those of :func:`.dashboard.dashboard_for_requests`. Requests without a time see nothing.
    """
    starts = _period_starts(requests.select("requested_at"), raw.select("scraped_at"))
    changes = inventory_changes(raw).withColumn("period", _period(F.unix_micros("at"), starts))
    asked = requests.where("requested_at is not null").select(
        F.col("request_id").cast("long"), F.col("requested_at").alias("at"), _period(F.unix_micros("requested_at"), starts).alias("period"),
        request_key(F.col("model")).alias("model_family"), request_key(F.col("state")).alias("us_state"), F.lit(True).alias("asked"),
    )
    none = [F.lit(0).cast("long").alias(m) for m in MEASURES]
    rows = _held_at_start(changes, len(starts) + 1).unionByName(changes, allowMissingColumns=True).withColumn("asked", F.lit(False))
    rows = rows.unionByName(asked.select("*", *none), allowMissingColumns=True)
    # What was there at the start has no time and so comes first; a change counts for requests of the same time.
    by_time = rows.repartition("period").sortWithinPartitions("period", "at", "asked").drop("at")
    figures = by_time.mapInArrow(_answer, "request_id long, panel string, label string, " + ", ".join(f"{m} long" for m in MEASURES))
    timeless = requests.where("requested_at is null").select(F.col("request_id").cast("long"), F.lit("total").alias("panel"), F.lit(None).cast("string").alias("label"), *none)
    return finish(figures.unionByName(timeless), "request_id", "panel", "label")
