"""Phones that a seller lists again under another listing_id.

Listings are linked through their titles: same seller, model and storage, and nearly the same words.
Each listing looks through the earlier ones of its phone, the one seen last first, and stops at the first
similar title, so that pairs of similar titles, whose number grows with the square of a bulk seller's
listings, are never made. A seller's many listings of one phone are dealt out by their rarest words: of two
titles that share at least 80% of their words, two of the rarest few words of either are in both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import run_folder
from .cleaning import clean_listings

#: Words in both titles, of the words in either, in percent.
MIN_OVERLAP_PCT = 80
#: Scrapes of one seller's phone above which its listings are dealt out by words, and the share of them that makes a word frequent.
BULK_ROWS, FREQUENT = 2000, 0.01
#: Listings that are searched together.
CHUNK_ROWS = 100_000
#: A word of a title in small letters, and what a phone must have to be compared with others.
_WORD, _KNOWN = r"[\p{L}\p{Nd}]+", "seller is not null and model_family is not null and storage_gb_numeric > 0"


def _words(title: str) -> Column:
    """Digests of the distinct words."""
    return F.transform(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(_WORD), F.lit(0))), lambda w: F.xxhash64(w))


def _phone() -> list[Column]:
    """Two digests of seller, model and storage: where listings of the phone meet, and what tells it from others there."""
    columns = [F.lower(F.trim("seller")), F.col("model_family"), F.col("storage_gb_numeric")]
    return [F.xxhash64(*columns).alias("phone_place"), F.xxhash64(*reversed(columns)).alias("phone")]


def _listings(scrapes: DataFrame) -> DataFrame:
    """Each listing that can be a relisting or be relisted: phone, title words, first and last scrape."""
    columns = F.struct("title", "seller", "model_family", "storage_gb_numeric")
    spans = scrapes.groupBy("listing_id").agg(
        F.max_by(columns, "scraped_at").alias("last_row"), F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen")
    )
    found = spans.select("listing_id", "first_seen", "last_seen", "last_row.*").where(_KNOWN).where(F.lower("title").rlike(_WORD))
    return found.select("listing_id", F.unix_micros("first_seen").alias("first_seen"), F.unix_micros("last_seen").alias("last_seen"), *_phone(), _words("title").alias("words"))


def _written(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a folder of this run, so that its size is known when joins with it are planned."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _bulk_phones(scrapes: DataFrame) -> DataFrame:
    """Phones with many scrapes, and the frequent words of their titles, the most frequent last.

    Few phones have that many, so that Spark can send them to all tasks instead of shuffling the listings to them,
    as long as their table is below its broadcast threshold.
    """
    rows = scrapes.where(_KNOWN).select(_phone()[0], "title")
    bulk = _written(rows.groupBy("phone_place").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > BULK_ROWS), "bulk_phones")
    times = rows.join(bulk, "phone_place").select("phone_place", "rows", F.explode(_words("title")).alias("word")).groupBy("phone_place", "rows", "word").count()
    frequent = F.when(F.col("count") > F.col("rows") * FREQUENT, F.struct("count", "word"))
    words = times.groupBy("phone_place").agg(F.array_sort(F.collect_list(frequent)).alias("frequent"))
    return _written(words.select("phone_place", F.col("frequent.word").alias("frequent")), "bulk_phone_words")


def _places(listings: DataFrame, bulk: DataFrame) -> DataFrame:
    """Each listing once for every ``place`` where it meets similar ones: its phone's or, in bulk, those of two of its rarest words."""
    placed = listings.join(bulk, "phone_place", "left")
    by_rarity = F.array_sort(F.transform("words", lambda w: F.struct(F.array_position("frequent", w).alias("often"), w.alias("word"))))["word"]
    # At least 80% of a title's words are in any similar one, so two of these few are.
    few = F.size("words") - F.ceil(F.size("words") * MIN_OVERLAP_PCT / 100).cast("int") + 2
    placed = placed.withColumn("rare", F.when(F.col("frequent").isNotNull(), F.slice(by_rarity, F.lit(1), few)))
    pairs = F.flatten(F.transform("rare", lambda a, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda b: F.xxhash64("phone_place", a, b))))
    places = F.when(F.size("rare") > 1, pairs).otherwise(F.array(F.xxhash64("phone_place", F.col("rare")[0])))
    return placed.select(
        F.explode(F.when(F.col("rare").isNull(), F.array("phone_place")).otherwise(places)).alias("place"), "phone", "words", "first_seen", "last_seen", "listing_id"
    )


def _search(rows: pa.Table) -> pa.RecordBatch:
    """For each listing the latest earlier one at its place with a similar title."""
    place, phone, first, last, ids = (rows[c].to_numpy() for c in ("place", "phone", "first_seen", "last_seen", "listing_id"))
    lists = rows["words"].combine_chunks()
    words, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    # Words that are in one of two titles leave their bit in the difference of these, unless they meet in one.
    bits = np.bitwise_xor.reduceat(np.uint64(1) << (words.view(np.uint64) & np.uint64(63)), starts)

    _, group = np.unique(place, return_inverse=True)
    times, moment = np.unique(np.concatenate([first, last]), return_inverse=True)
    began, ended = group * len(times) + moment[: len(ids)], group * len(times) + moment[len(ids) :]
    order = np.lexsort((ids, ended))
    at, lowest = np.searchsorted(ended[order], began), np.searchsorted(ended[order], group * len(times))

    source, overlap = np.full(len(ids), -1), np.zeros(len(ids))
    looking = np.flatnonzero(at > lowest)
    while len(looking):
        at[looking] -= 1
        other = order[at[looking]]
        both_sizes = sizes[looking] + sizes[other]
        # At an overlap of p percent, (100 - p) / (100 + p) of the words of both titles are in one only.
        near = np.bitwise_count(bits[looking] ^ bits[other]) * np.int64(100 + MIN_OVERLAP_PCT) <= both_sizes * (100 - MIN_OVERLAP_PCT)
        near &= phone[looking] == phone[other]
        a, b, either = looking[near], other[near], both_sizes[near]
        common = _common_words(words, starts, sizes, a, b)
        either = either - common
        similar = common * 100 >= either * MIN_OVERLAP_PCT
        source[a[similar]], overlap[a[similar]] = b[similar], common[similar] / either[similar]
        looking = looking[(source[looking] < 0) & (at[looking] > lowest[looking])]
    found = np.flatnonzero(source >= 0)
    earlier = source[found]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[found], last[earlier], ids[earlier], overlap[found])], ["listing_id", "last_seen", "relisted_from", "title_overlap"])


def _common_words(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the titles ``a`` share with the titles ``b``, pair by pair."""
    titles, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
    count = sizes[titles]
    pair, first = np.repeat(pair, count), np.cumsum(count) - count
    word = words[np.repeat(starts[titles] - first, count) + np.arange(len(pair))]
    order = np.lexsort((word, pair))
    pair, word = pair[order], word[order]
    # A title has a word once.
    twice = (pair[1:] == pair[:-1]) & (word[1:] == word[:-1])
    return np.bincount(pair[1:][twice], minlength=len(a))


def _search_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_search` over rows sorted by place, some whole places at a time."""
    held, rows, enough = [], 0, CHUNK_ROWS
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            place = table["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1]))
            if whole:
                yield _search(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), len(place) - whole
            enough = max(CHUNK_ROWS, 2 * rows)
    if rows:
        yield _search(pa.Table.from_batches(held))


def relisted_phones(raw: DataFrame) -> DataFrame:
    """listing_id, relisted_from and title_overlap of each listing that relists an earlier one of its seller.

    The earlier listing's last scrape is before the later one's first; of several the one seen last
    counts, then the greatest listing_id.
    """
    scrapes = clean_listings(raw.where("scraped_at is not null"))
    placed = _places(_listings(scrapes), _bulk_phones(scrapes)).repartition("place").sortWithinPartitions("place")
    found = placed.mapInArrow(_search_places, "listing_id long, last_seen long, relisted_from long, title_overlap double")
    latest = found.groupBy("listing_id").agg(F.max(F.struct("last_seen", "relisted_from", "title_overlap")).alias("latest"))
    return latest.select("listing_id", "latest.relisted_from", "latest.title_overlap")
