"""Mines hard negatives: vectors of another label whose inner product with an anchor comes close to that of its positives.

Candidates get one more component that brings all of them to the same length, so that they lie
on a sphere and a larger inner product with an anchor means a smaller angle. A cover tree over
them has, level by level, centres whose covering angle shrinks. The angle between an anchor and a
centre then bounds the inner products with all that the centre covers: nodes outside the wanted
window are skipped, the most promising leaves are looked at first, and their vectors are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from resaleflow.llm.frames import keep_written

#: A tree holds about that many candidates, and a task compares them with at most about that many anchors.
TREE_ROWS, TASK_ANCHORS = 20_000, 10_000
#: A node with so few vectors is a leaf; the covering angle shrinks by `SHRINK` from level to level.
LEAF_ROWS, SHRINK = 48, 0.8
#: Bounds of a node cost about as much as comparing so many vectors: a node whose groups would have fewer on average is a leaf, too.
GROUP_ROWS = 16
#: Vectors of a leaf that are compared together.
BLOCK_ROWS = 256
#: Anchors that go down a tree together.
TOGETHER = 256
#: Each anchor looks at that many of its best blocks in the first two turns, and at all that are left in the third.
TURNS = (4, 32)


class CoverTree:
    """Nodes in order of their level; node k covers `order[first[k]:last[k]]`, all within `angle[k]` of its centre.

    Leaves are cut into blocks: the leaf, start and end of each.
    """

    def __init__(self, vectors: np.ndarray):
        self.length = max(float(np.sqrt((vectors**2).sum(axis=1).max(initial=0))), 1.0)
        scaled = vectors / self.length
        sphere = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
        self.order = np.arange(len(vectors))
        first, last, centre, angle, parent, leaf = [0], [len(vectors)], [0], [np.pi], [-1], []
        at = 0
        while at < len(first):
            own = self.order[first[at] : last[at]]
            angles = np.arccos(np.clip(sphere[own] @ sphere[centre[at]], -1, 1))
            angle[at] = float(angles.max(initial=0))
            leaf.append(len(own) <= LEAF_ROWS or angle[at] < 1e-6)
            groups = [] if leaf[at] else self._groups(sphere, own, np.cos(angle[at] * SHRINK))
            leaf[at] = not groups
            if groups:
                self.order[first[at] : last[at]] = np.concatenate(groups)
                ends = first[at] + np.cumsum([len(g) for g in groups])
                first += [first[at], *ends[:-1].tolist()]
                last += ends.tolist()
                centre += [int(g[0]) for g in groups]
                angle += [0.0] * len(groups)
                parent += [at] * len(groups)
            at += 1
        self.first, self.last, self.centre, self.parent = (np.array(x) for x in (first, last, centre, parent))
        self.angle, self.leaf = np.array(angle), np.array(leaf)
        self.blocks = [(k, begin, min(begin + BLOCK_ROWS, last[k])) for k in np.flatnonzero(leaf) for begin in range(first[k], last[k], BLOCK_ROWS)]

    @staticmethod
    def _groups(sphere: np.ndarray, own: np.ndarray, least: float) -> list[np.ndarray]:
        """Groups of rows whose cosine with the group's first row is `least` or more; none if they would be too small."""
        groups, left = [], own
        while len(left):
            if (len(groups) + 1) * GROUP_ROWS > len(own):
                return []
            near = sphere[left] @ sphere[left[0]] >= least
            near[0] = True
            groups.append(left[near])
            left = left[~near]
        return groups


class _Vectors:
    """Rows of a task, one for each id: ids, labels and vectors in fixed point, and the products asked for."""

    def __init__(self, table: pa.Table, width: int, scale: int):
        lists = table["vector"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.vectors = np.zeros((len(sizes), width))
        self.vectors[row, place] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.wanted = table["wanted"].to_pylist() if "wanted" in table.column_names else None
        if len(np.unique(self.ids)) < len(self.ids):
            order = np.lexsort((*self.vectors.T[::-1], self.labels, self.ids))
            one = order[np.concatenate([[True], np.diff(self.ids[order]) != 0])]
            self.ids, self.labels, self.vectors = self.ids[one], self.labels[one], self.vectors[one]
            self.wanted = [self.wanted[i] for i in one] if self.wanted else None


def _width(*tables: pa.Table) -> int:
    return max((pc.max(t["vector"].combine_chunks().value_lengths()).as_py() or 0 for t in tables if len(t)), default=0)


def _best(tree: CoverTree, vectors: np.ndarray, anchors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, ids: np.ndarray, k: int):
    """For each window of products (anchor, low, high) the k best allowed vectors: windows, vectors and products.

    `allowed(a, v)` tells which pairs of anchors and vectors may be returned. Equal products go by `ids`.
    """
    lengths = np.sqrt((anchors**2).sum(axis=1))
    reach = lengths * tree.length
    between = np.arccos(np.clip(vectors[tree.centre] @ anchors.T / np.maximum(reach, 1e-300), -1, 1))
    most = reach * (np.cos(np.maximum(between - tree.angle[:, None], 0)) + 1e-6) + 1e-6
    least = reach * (np.cos(np.minimum(between + tree.angle[:, None], np.pi)) - 1e-6) - 1e-6
    # From level to level: what a node can't hold, those below it can't either.
    inside = (most[:, owner] >= low) & (least[:, owner] <= high)
    for node in range(1, len(inside)):
        inside[node] &= inside[tree.parent[node]]
    leaves = np.array([leaf for leaf, _, _ in tree.blocks], np.int64)
    inside, hope = inside[leaves], np.minimum(most[leaves][:, owner], high)
    place = np.argsort(np.argsort(np.where(inside, -hope, np.inf), axis=0), axis=0)
    enough, begin = low.copy(), 0
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for end in (*TURNS, len(leaves)):
        parts, turn = [found], inside & (place >= begin) & (place < end) & (hope >= enough)
        for block in np.flatnonzero(turn.any(axis=1)):
            own, windows = tree.order[slice(*tree.blocks[block][1:])], np.flatnonzero(turn[block])
            asked, which = np.unique(owner[windows], return_inverse=True)
            products = (anchors[asked] @ vectors[own].T)[which]
            w, v = np.nonzero((products >= enough[windows, None]) & (products <= high[windows, None]))
            fits = allowed(owner[windows[w]], own[v])
            w, v = w[fits], v[fits]
            parts.append((windows[w], own[v], products[w, v]))
        w, v, products = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids[v], -products, w))
        w, v, products = w[order], v[order], products[order]
        rank = np.arange(len(w)) - np.searchsorted(w, w)
        found = tuple(x[rank < k] for x in (w, v, products))
        enough[w[rank == k - 1]] = products[rank == k - 1]
        begin = end
    return found


def _search(candidates: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, window: tuple[int, int], k: int, scale: int) -> DataFrame:
    """For each anchor and wanted product the k best candidates of its own or of other labels, at least k in all if there are so many.

    A wanted product p asks for products from window[0] to window[1] percent of p; a null one for any.
    Candidates are dealt to trees and anchors to parts by their ids; each tree meets each part in a task of its own.
    """
    trees, parts = blocks
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("*", deal(trees).alias("tree"), every(parts).alias("part"))
    right = anchors.select("*", every(trees).alias("tree"), deal(parts).alias("part"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out, width = [], _width(left, right)
        if len(left) and len(right):
            own, asking = _Vectors(left, width, scale), _Vectors(right, width, scale)
            tree = CoverTree(own.vectors)
            for begin in range(0, len(asking.ids), TOGETHER):
                some = slice(begin, begin + TOGETHER)
                ids, labels = asking.ids[some], asking.labels[some]
                windows = [(i, p) for i, wanted in enumerate(asking.wanted[some]) for p in wanted]
                owner = np.array([i for i, _ in windows], np.int64)
                low = np.array([-np.inf if p is None else -(-window[0] * p // 100) for _, p in windows], float)
                high = np.array([np.inf if p is None else window[1] * p // 100 for _, p in windows], float)

                def allowed(a: np.ndarray, v: np.ndarray) -> np.ndarray:
                    return ((labels[a] == own.labels[v]) == same_label) & (ids[a] != own.ids[v])

                w, v, products = _best(tree, own.vectors, asking.vectors[some], owner, low, high, allowed, own.ids, k)
                wanted = pa.array([p for _, p in windows], pa.int64()).take(pa.array(w))
                out.append(pa.table([pa.array(ids[owner[w]]), wanted, pa.array(own.ids[v]), pa.array(products.astype(np.int64))], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64())] * 4, names)

    names = ["anchor_id", "wanted", "found_id", "product"]
    groups = [x.groupBy("tree", "part") for x in (left, right)]
    found = groups[0].cogroup(groups[1]).applyInArrow(run, ", ".join(f"{n} long" for n in names))
    best = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("product"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives, best first.

    `vectors` has vec_id, label and embedding; other columns don't matter. Components count in fixed
    point, as floor(scale * x), so that inner products are whole numbers (exact up to 2**53) and ties
    are true ones; ties go to the smaller vec_id. An anchor's positives are the other rows of its label
    with the highest products. Its negatives have another label and a product from window[0] to
    window[1] percent of the positive's.

    Rows without id, label or vector, or with a component that is missing or not finite, take no part.
    Of rows with one vec_id the one with the smallest label, then vector, counts. Shorter vectors are
    filled up with zeros. An anchor without positives, or a positive without negatives, has no row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Every anchor is compared with the whole table, a block of anchors with a block of rows at a time.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    columns = F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")
    rows, asking = usable.select(*columns), usable.where(is_anchor).select(*columns)
    n_rows, n_anchors = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks = max(1, -(-n_rows // TREE_ROWS)), max(1, -(-n_anchors // TASK_ANCHORS))

    anything = F.array(F.lit(None).cast("long"))
    near = _search(rows, asking.withColumn("wanted", anything), blocks, True, window, positives, scale)
    near = keep_written(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("product").alias("positive_score")), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    hard = _search(rows, asking.join(wanted, "id"), blocks, False, window, negatives, scale)
    hard = hard.select("anchor_id", F.col("wanted").alias("positive_score"), F.col("rank").cast("int"), F.col("found_id").alias("negative_id"), F.col("product").alias("negative_score"))
    found = near.join(hard, ["anchor_id", "positive_score"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
