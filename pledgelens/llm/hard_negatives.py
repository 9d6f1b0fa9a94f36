"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors lie in a multiway tree of hyperplanes, in the manner of GNAT (Brin, "Near Neighbor Search
in Large Metric Spaces", 1995).  A node has several split points, and a vector belongs to the
nearest.  For each split point, the node stores how near to it and how far from it the vectors
of every subtree lie.  A range of inner products is a range of distances from the anchor, so the
triangle inequality gives an annulus around each split point in which all results must lie; a
subtree whose range lies outside one of these annuli is left out.  The leaves that remain are
searched exactly, as products of matrices.

Split points come from a bounded sample of rows.  All rows are in the tree, and no leaf that may
hold a result is left out, so results are exact.  In high dimensions few leaves can be ruled out;
then every anchor meets all rows, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelens.llm.batches import saved, slices

SAMPLE = 4096
FANOUT = 8
DEPTH = 2
# Rows of a block, and anchors that meet it at once.
BLOCK = 8192
BUNDLE = 512
NOTHING = -(2**62)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


class Tree:
    """Split points of each node; a child is another node or, if negative, the leaf ``~child``.

    ``ranges[node]`` holds the least and greatest distance of each child's vectors from each
    split point, and, as a last column, from the origin.
    """

    def __init__(self, sample: np.ndarray, fanout: int = FANOUT, depth: int = DEPTH):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample, fanout, depth)
        self.ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _grow(self, rows: np.ndarray, fanout: int, depth: int) -> int:
        chosen = [0] if len(rows) else []
        # Each further split point is the row farthest from those before it.
        while depth and len(chosen) < min(fanout, len(rows)):
            gap = _distances(rows, rows[chosen]).min(1)
            if not gap.max() > 0:
                break
            chosen.append(int(gap.argmax()))
        if len(chosen) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node, points = len(self.points), rows[chosen]
        self.points.append(points)
        self.children.append([])
        nearest = _distances(rows, points).argmin(1)
        self.children[node] = [self._grow(rows[nearest == j], fanout, depth - 1) for j in range(len(points))]
        return node

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """The leaf of each row; and per node and child on the way, the rows and their distances."""
        leaf, passed, todo = np.zeros(len(rows), np.int64), [], [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                leaf[own] = ~node
                continue
            gaps = _distances(rows[own], np.vstack([self.points[node], np.zeros(rows.shape[1])]))
            nearest = gaps[:, :-1].argmin(1)
            for j, child in enumerate(self.children[node]):
                if (nearest == j).any():
                    passed.append((node, j, own[nearest == j], gaps[nearest == j]))
                    todo.append((child, own[nearest == j]))
        return leaf, passed

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold vectors scoring ``low`` to ``high`` with an anchor, and these anchors."""
        squares, todo = (anchors.astype(float) ** 2).sum(1), [(self.root, np.arange(len(anchors)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                yield ~node, own
                continue
            gaps = np.sqrt(squares[own])[:, None]
            gaps = np.hstack([_distances(anchors[own], self.points[node]), gaps])
            nearest, farthest = self.ranges[node]
            for j, child in enumerate(self.children[node]):
                if not np.isfinite(nearest[j, -1]):
                    continue
                # |a - x|^2 = |a|^2 + |x|^2 - 2 a.x bounds the distance of any result in this subtree.
                outer = np.sqrt(np.maximum(0, squares[own] + farthest[j, -1] ** 2 - 2 * low[own]))[:, None]
                inner = np.sqrt(np.maximum(0, squares[own] + nearest[j, -1] ** 2 - 2 * high[own]))[:, None]
                slack = 1e-6 * (1 + gaps + outer)
                meets = (farthest[j] >= np.maximum(gaps - outer, inner - gaps) - slack) & (nearest[j] <= gaps + outer + slack)
                if meets.all(1).any():
                    todo.append((child, own[meets.all(1)]))


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, width)


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products; as floats where those are exact, which is much faster."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return a.astype(float) @ b.T.astype(float) if bound < 2**46 else a @ b.T


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row; earlier columns win ties."""
    scores = np.where(allowed, scores, NOTHING)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _pack(width: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("v")
            flat = values.flatten().to_numpy()
            sizes = np.diff(values.offsets.to_numpy())
            # Shorter vectors are filled up with zeros.
            full = np.zeros((len(batch), width), "<i8")
            full[np.repeat(np.arange(len(batch)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "anchor")), pa.array([row.tobytes() for row in full], pa.binary())], ["vec_id", "label", "anchor", "vector"]
            )

    return pack


def _placed(tree: Tree, parts: np.ndarray, width: int) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "vector"):
            leaf, _ = tree.place(_vectors(batch.column("vector"), width))
            part = batch.column("spread").to_numpy() % parts[leaf]
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(part), *(batch.column(c) for c in ("vec_id", "label", "vector"))], ["leaf", "part", "vec_id", "label", "vector"]
            )

    return place


RANGES = "array<struct<node:long,child:long,point:long,near:double,far:double>>"


def _blocks(tree: Tree, width: int) -> Callable:
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "vector"):
            leaf, part = (batch.column(c).to_numpy() for c in ("leaf", "part"))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(leaf)]):
                own = _vectors(batch.column("vector").slice(a, b - a), width)
                ranges = [
                    {"node": node, "child": child, "point": i, "near": gaps[:, i].min(), "far": gaps[:, i].max()}
                    for node, child, _, gaps in tree.place(own)[1]
                    for i in range(gaps.shape[1])
                ]
                ids, labels = (batch.column(c).slice(a, b - a).to_numpy().astype("<i8").tobytes() for c in ("vec_id", "label"))
                row = {"leaf": leaf[a], "part": part[a], "ids": ids, "labels": labels, "vectors": own.tobytes(), "ranges": ranges}
                yield pa.RecordBatch.from_pylist([row], BLOCK_TYPE)

    return block


_RANGE_TYPE = pa.struct([*((c, pa.int64()) for c in ("node", "child", "point")), ("near", pa.float64()), ("far", pa.float64())])
BLOCK_TYPE = pa.schema([("leaf", pa.int64()), ("part", pa.int64()), *((c, pa.binary()) for c in ("ids", "labels", "vectors")), ("ranges", pa.list_(_RANGE_TYPE))])


class Search:
    """What the tasks of both searches need: the tree, its sample, and which scores are wanted.

    It is sent to every task, so the steps that start Spark jobs stand outside of it.
    """

    def __init__(self, sample: pa.Table, n: int, width: int, positives: int, negatives: int, low: int, high: int):
        self.width, self.k, self.negatives, self.low, self.high = width, positives, negatives, low, high
        self.sample = _vectors(sample["vector"], width)
        self.sample_ids, self.sample_labels = sample["vec_id"].to_numpy(), sample["label"].to_numpy()
        self.tree = Tree(self.sample)
        shares = np.bincount(self.tree.place(self.sample)[0], minlength=self.tree.leaves) / max(1, len(self.sample))
        # Crowded leaves are dealt over several blocks.
        self.parts = np.maximum(1, np.ceil(shares * n / BLOCK)).astype(np.int64)

    def _window(self, anchors, ids, labels, wanted) -> tuple[np.ndarray, np.ndarray]:
        """Scores between which an anchor's results lie.  What the sample holds bounds them from below."""
        scores, same = _exact(anchors, self.sample), labels[:, None] == self.sample_labels
        if wanted is None:
            return self._least(scores, same & (ids[:, None] != self.sample_ids), self.k), np.full(len(ids), np.inf)
        low, high = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
        for p in wanted.T:
            has = p != NOTHING
            found = self._least(scores, ~same & self._fits(scores, p), self.negatives)
            low = np.where(has, np.minimum(low, np.maximum(found, self.low / self.high * p)), low)
            high = np.where(has, np.maximum(high, p), high)
        return low, high

    @staticmethod
    def _least(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
        if scores.shape[1] < k:
            return np.full(len(scores), -np.inf)
        kth = np.partition(np.where(allowed, scores, NOTHING), -k, axis=1)[:, -k].astype(float)
        return np.where(kth <= NOTHING, -np.inf, kth)

    def _fits(self, scores: np.ndarray, positive: np.ndarray) -> np.ndarray:
        p = positive[:, None]
        return (100 * scores >= self.low * p) & (100 * scores <= self.high * p) & (p != NOTHING)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BUNDLE):
                own = batch.slice(start, BUNDLE)
                ids, labels = (own.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors, wanted = _vectors(own.column("vector"), self.width), None
                if "scores" in own.schema.names:
                    wanted = np.array([[*s, *[NOTHING] * (self.k - len(s))] for s in own.column("scores").to_pylist()], "<i8").reshape(-1, self.k)
                for leaf, some in self.tree.search(vectors, *self._window(vectors, ids, labels, wanted)):
                    packed = [a[some].astype("<i8").tobytes() for a in (ids, labels, vectors)] + [b"" if wanted is None else wanted[some].tobytes()]
                    m = int(self.parts[leaf])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([leaf] * m), pa.array(range(m)), *(pa.array([p] * m, pa.binary()) for p in packed)], ["leaf", "part", "a_ids", "a_labels", "a_vectors", "a_wanted"]
                    )

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda value: np.frombuffer(value, "<i8")
        for batch in slices(batches, "vectors", 1):
            row = batch.to_pylist()[0]
            ids, labels, a_ids, a_labels = (number(row[c]) for c in ("ids", "labels", "a_ids", "a_labels"))
            scores = _exact(*(number(row[c]).reshape(-1, self.width) for c in ("a_vectors", "vectors")))
            same = a_labels[:, None] == labels
            if row["a_wanted"]:
                wanted = number(row["a_wanted"]).reshape(-1, self.k)
                found = [(i, *_best(scores, ~same & self._fits(scores, p), self.negatives)) for i, p in enumerate(wanted.T)]
            else:
                found = [(0, *_best(scores, same & (a_ids[:, None] != ids), self.k))]
            for i, anchor, other in found:
                columns = [a_ids[anchor], np.full(len(anchor), i), ids[other], scores[anchor, other].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "vec_id", "score"])


def _spread() -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))


def sampled(vectors: DataFrame, n: int) -> pa.Table:
    """The ``SAMPLE`` rows with the smallest hashes."""
    # Twice as many rows as wanted are expected below the threshold.
    near = vectors.where(_spread() < F.lit(min(1 << 40, int((1 << 40) * 2 * SAMPLE / max(1, n)))))
    return near.select("vec_id", "label", "vector").orderBy(_spread()).limit(SAMPLE).toArrow()


def index(vectors: DataFrame, search: Search) -> DataFrame:
    """Write all vectors as blocks, each within a leaf, and note the distances in the tree."""
    tree, width = search.tree, search.width
    placed = vectors.withColumn("spread", _spread()).mapInArrow(_placed(tree, search.parts, width), "leaf long, part long, vec_id long, label long, vector binary")
    ordered = placed.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "vec_id")
    blocks = saved(ordered.mapInArrow(_blocks(tree, width), f"leaf long, part long, ids binary, labels binary, vectors binary, ranges {RANGES}"), "vector-blocks")
    # A row for each pair of a split point and a child of its node.
    found = blocks.select(F.inline("ranges")).groupBy("node", "child", "point").agg(F.min("near"), F.max("far")).collect()
    tree.ranges = {i: (np.full((len(p), len(p) + 1), np.inf), np.full((len(p), len(p) + 1), -np.inf)) for i, p in enumerate(tree.points)}
    for node, child, point, near, far in found:
        tree.ranges[node][0][child, point] = near
        tree.ranges[node][1][child, point] = far
    return blocks.drop("ranges")


def nearest(search: Search, blocks: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The first ``k`` results of each anchor, or of each of its positives if it has ``scores``."""
    routed = anchors.mapInArrow(search.route, "leaf long, part long, a_ids binary, a_labels binary, a_vectors binary, a_wanted binary")
    met = routed.join(blocks, ["leaf", "part"]).mapInArrow(search.meet, "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score ``low`` to ``high`` % of the positive.

    ``vectors`` has ``vec_id``, ``label`` (both integral) and ``embedding`` (an array of numbers);
    ``anchors`` is a condition on them.  Components are multiplied by ``scale`` and rounded down,
    so that scores, the inner products, are exact integers.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Higher scores come first, then smaller ids.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no
    part.  Of rows that repeat an id, the one with the smallest label, then vector, counts.  Shorter
    vectors count as filled up with zeros.  Other columns are ignored; an empty table, and an anchor
    without positives, give no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    component = lambda x: F.floor(x.cast("double") * scale).cast("long")
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", component).alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    unique = saved(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"), "vectors")
    width, n_anchors = unique.agg(F.greatest(F.max(F.size("v")), F.lit(1)), F.count(F.when(F.col("anchor"), 1))).first()
    packed = unique.mapInArrow(_pack(width), "vec_id long, label long, anchor boolean, vector binary")
    n = unique.count()
    search = Search(sampled(packed, n), n, width, positives, negatives, low, high)
    blocks = index(packed, search)
    # Full bundles keep the number of meetings between anchors and blocks small.
    chosen = packed.where("anchor").select("vec_id", "label", "vector").repartition(max(1, n_anchors // BUNDLE))
    found = saved(nearest(search, blocks, chosen, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")), "positives")
    scores = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    scores = scores.select(F.col("anchor_id").alias("vec_id"), F.col("p.positive_score").alias("scores"))
    near = nearest(search, blocks, chosen.join(scores, "vec_id").repartition(max(1, n_anchors // BUNDLE)), negatives)
    near = near.select("anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
