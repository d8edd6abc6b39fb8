"""Many boosted classifiers fitted in one pass over the data: trials, folds or both.

Features are cut into at most 64 bins once and written to shared storage as blocks of arrays.
Each tree level then takes one Spark job for all models together: every partition adds up the
gradient histograms of its rows, below the root only for the lighter child of each split, as
its sibling is the parent minus it. The histograms, bounded by nodes x features x bins, are
all that comes back. Margins are cached after each round and follow from the stored rows, so a
lost executor costs little.

The scores of the models on their own test rows come from the same job as the next round's
first level. A caller may stop any model after any round by looking at them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwise.functions.blocks import added_up, narrowed, write_blocks
from gradwise.session import remove_own, shared_dir

BINS = 64  # bin 0 holds missing values
SCORES = 2048  # margin bins for ranking metrics, evenly spaced over -RANGE..RANGE
RANGE = 12.0
BLOCKS = 8192, 65_536  # least and most rows that are worked on at a time
AFRESH = 20  # rounds after which margins are worked out afresh from the stored rows


@dataclass(frozen=True)
class Candidate:
    """Settings of one model, and the parts of the rows that train and test it."""

    train: tuple[int, ...]
    test: tuple[int, ...]
    depth: int = 4
    eta: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    positive_weight: float = 1.0  # of positive rows in training
    seed: int = 0


@dataclass
class Score:
    """Weighted results of one model on its test rows after a round."""

    log_loss: float
    accuracy: float
    positives: np.ndarray = field(repr=False)  # weight by margin bin, ascending
    negatives: np.ndarray = field(repr=False)

    def pr_auc(self) -> float:
        """Trapezoid area under precision and recall from (recall 0, precision 1); scores in one bin count as ties."""
        hit, miss = np.cumsum(self.positives[::-1]), np.cumsum(self.negatives[::-1])
        if hit[-1] <= 0:
            return 0.0
        seen = hit + miss > 0
        recall, precision = hit[seen] / hit[-1], hit[seen] / (hit + miss)[seen]
        return float(np.trapezoid(np.append(1.0, precision), np.append(0.0, recall)))

    def best_profit(self, revenue: float, cost: float) -> float:
        """Highest profit of acting on all rows above some margin; each costs, each positive brings revenue."""
        hit, miss = np.cumsum(self.positives[::-1]), np.cumsum(self.negatives[::-1])
        return float((revenue * hit - cost * (hit + miss)).max())


# ------------------------------------------------------------------ kernels

def step_down(bins: np.ndarray, node: np.ndarray, level: tuple) -> np.ndarray:
    """Node of each row one level deeper; bins are by (feature, row), a level is (feature, last bin on the left, missing left) by node."""
    feature, cut, left = level
    right = np.arange(BINS) > cut[:, None]
    right[:, 0] = ~left
    if len(feature) == 1:
        return right[0].astype(np.int64)[bins[feature[0]]]
    code = bins.ravel().take(feature[node] * bins.shape[1] + np.arange(bins.shape[1]))
    return 2 * node + right.ravel().take(node * BINS + code)


def descend(bins: np.ndarray, levels: Sequence[tuple]) -> np.ndarray:
    """Node of each row below the given levels.

    Each split is compared with the whole column of its feature, which takes a fraction of the time
    of looking up the split of each row. Node numbers take one byte for up to eight levels.
    """
    kind = np.min_scalar_type(2 ** len(levels) - 1)
    node = np.zeros(bins.shape[1], kind)
    for depth, (feature, cut, left) in enumerate(levels):
        right = np.zeros(len(node), bool)
        for i, (f, last, missing_left) in enumerate(zip(feature.tolist(), cut.tolist(), left.tolist())):
            if last >= BINS - 1 and missing_left:
                continue  # all rows stay on the left
            beyond = bins[f] > last
            if not missing_left:
                beyond |= bins[f] == 0
            right |= beyond & (node == i) if depth else beyond
        node = node * kind.type(2) + right
    return node


def histograms(bins: Sequence[np.ndarray], node: np.ndarray, g: np.ndarray, h: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of g and of h by (feature, node, bin); bins are by (feature, row)."""
    start, cells = node * BINS, nodes * BINS
    sums = np.empty((2, len(bins), cells))
    for i, own in enumerate(bins):
        at = start + own
        sums[0, i], sums[1, i] = np.bincount(at, g, cells), np.bincount(at, h, cells)
    return sums.reshape(2, len(bins), nodes, BINS)


def best_splits(sums: np.ndarray, reg_lambda: float | np.ndarray, least: float | np.ndarray) -> np.ndarray:
    """For each node of [g or h, node, bin]: gain, last bin on the left, missing left, and g and h of both sides.

    A node without a gain keeps all its rows on the left. The penalty and the least weight of a side may differ by node.
    """
    missing, total, below = sums[:, :, :1], sums.sum(2, keepdims=True), np.cumsum(sums[:, :, 1:], 2)
    # missing rows go right, or left; without any it is the same
    left = np.concatenate([below, below + missing], 2) if missing.any() else below
    right = total - left
    gain = left[0] ** 2 / (left[1] + reg_lambda) + right[0] ** 2 / (right[1] + reg_lambda) - total[0] ** 2 / (total[1] + reg_lambda)
    gain[np.minimum(left[1], right[1]) < least] = 0.0
    at, node = gain.argmax(1), np.arange(sums.shape[1])
    side, cut = np.divmod(at, BINS - 1)
    out = np.column_stack([gain[node, at], cut + 1, side, left[0, node, at], left[1, node, at], right[0, node, at], right[1, node, at]])
    idle = out[:, 0] <= 1e-9
    out[idle] = np.column_stack([np.zeros(idle.sum()), np.full(idle.sum(), BINS), np.ones(idle.sum()), total[0, idle, 0], total[1, idle, 0], np.zeros((idle.sum(), 2))])
    return out


def choose(splits: np.ndarray, features: np.ndarray) -> tuple[tuple, np.ndarray]:
    """The best feature of each node from [feature, node, 7]: the level, and g and h of the nodes below it."""
    best = splits[:, :, 0].argmax(0)
    own = splits[best, np.arange(splits.shape[1])]
    return (features[best], own[:, 1].astype(np.int64), own[:, 2] > 0), own[:, 3:7].reshape(-1, 2)


def leaf_values(sums: np.ndarray, c: Candidate) -> np.ndarray:
    return -c.eta * sums[:, 0] / (sums[:, 1] + c.reg_lambda)


@lru_cache(1 << 14)  # drawn again for each series and each block of rows
def sampled_features(c: Candidate, width: int, round_: int) -> np.ndarray:
    k = max(1, int(c.colsample * width + 1e-9))
    return np.arange(width) if k == width else np.sort(np.random.default_rng([c.seed, round_]).choice(width, k, replace=False))


def sampled_rows(c: Candidate, key: np.ndarray, round_: int) -> np.ndarray:
    """Share of rows that a tree sees, by a hash of their key."""
    if c.subsample >= 1:
        return np.ones(len(key), bool)
    x = key.view(np.uint64) ^ np.uint64((c.seed * 1_000_003 + round_ + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) / 2.0**64 < c.subsample


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _next_nodes(bins: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """As ``step_down``, for several models at once: node is by (model, row), a level by (model, node)."""
    right = np.arange(BINS) > cut[..., None]
    right[..., 0] = ~left
    at = node + np.arange(len(node))[:, None] * feature.shape[1]
    code = bins.ravel().take(feature.ravel().take(at) * bins.shape[1] + np.arange(bins.shape[1]))
    return 2 * node + right.ravel().take(at * BINS + code)


def fit_in_memory(bins: np.ndarray, y: np.ndarray, test: np.ndarray, models: Sequence[Candidate], rounds: int) -> np.ndarray:
    """Probabilities of the test rows by (model, row), from models of a small series, such as the bars of one symbol.

    The models grow together: on a few thousand rows one array step for all of them takes
    little more time than for one.
    """
    order = sorted(range(len(models)), key=lambda m: -models[m].depth)  # those that still grow come first
    own = [models[m] for m in order]
    mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    margin, out = (np.full((len(own), len(x)), np.log(mean / (1 - mean))) for x in (bins, test))
    keys = [np.random.default_rng(c.seed).integers(0, 2**63 - 1, len(bins)) for c in own]
    bins, test = np.ascontiguousarray(bins.T), np.ascontiguousarray(test.T)
    codes = bins.astype(np.intp)
    penalty, eta, depths = (np.array([getattr(c, name) for c in own]) for name in ("reg_lambda", "eta", "depth"))
    least = np.array([c.min_child_weight for c in own])
    for r in range(rounds):
        p, use = probability(margin), np.stack([sampled_rows(c, key, r) for c, key in zip(own, keys)])
        g, h = (p - y) * use, p * (1 - p) * use
        features = [sampled_features(c, len(bins), r) for c in own]
        model, feature = np.repeat(np.arange(len(own)), [len(x) for x in features]), np.concatenate(features)
        node, reached = np.zeros(margin.shape, np.intp), np.zeros(out.shape, np.intp)
        for depth in range(depths[0]):
            growing, nodes = int((depths > depth).sum()), 2**depth
            m, f = model[model < growing], feature[model < growing]
            cells = nodes * BINS
            at = (node * BINS)[m] + codes[f]
            at += np.arange(len(m))[:, None] * cells
            at = at.ravel()
            sums = np.stack([np.bincount(at, x[m].ravel(), len(m) * cells) for x in (g, h)]).reshape(2, -1, BINS)
            found = best_splits(sums, penalty[m].repeat(nodes)[:, None], least[m].repeat(nodes)[:, None]).reshape(len(m), nodes, 7)
            gain, pair = np.full((growing, len(bins), nodes), -1.0), np.zeros((growing, len(bins)), np.intp)
            gain[m, f], pair[m, f] = found[:, :, 0], np.arange(len(m))
            best = gain.argmax(1)
            split = found[pair[np.arange(growing)[:, None], best], np.arange(nodes)]
            level = best, split[..., 1].astype(np.int64), split[..., 2] > 0
            node, reached = _next_nodes(bins, node[:growing], *level), _next_nodes(test, reached[:growing], *level)
            done = slice(int((depths > depth + 1).sum()), growing)
            below = split[done, :, 3:7].reshape(-1, 2 * nodes, 2)
            value = -eta[done, None] * below[..., 0] / (below[..., 1] + penalty[done, None])
            margin[done] += np.take_along_axis(value, node[done], 1)
            out[done] += np.take_along_axis(value, reached[done], 1)
    return probability(out)[np.argsort(order)]


def bin_edges(x: np.ndarray) -> list[np.ndarray]:
    """Inner quantile edges of each column of a small matrix."""
    return [np.unique(np.quantile(v, np.linspace(0, 1, BINS - 1)[1:-1])) for v in x.T]


def to_bins(columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Right-closed bins from 1 on, 0 for NaN."""
    return np.column_stack([np.where(np.isnan(v), 0, np.searchsorted(e, v, "left") + 1) for v, e in zip(columns, edges, strict=True)]).astype(np.uint8)


# ------------------------------------------------------------------ on Spark

def _blocks(edges: list[np.ndarray]) -> Callable:
    """Turns rows into arrays, with the bins by (feature, row)."""

    def run(table: pa.Table) -> dict[str, np.ndarray]:
        values = [table.column(f"x{i}").to_numpy().astype(float) for i in range(len(edges))]
        part = table.column("part").to_numpy()
        order = np.argsort(part, kind="stable")  # the rows of a part lie together
        parts, first = np.unique(part[order], return_index=True)
        block = {c: table.column(c).to_numpy()[order] for c in ("key", "y", "w")}
        bins = np.ascontiguousarray(to_bins(values, edges).T[:, order])
        return {"bins": bins, "parts": dict(zip(parts.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(part)]))),
                "key": block["key"], "y": narrowed(block["y"]), "w": narrowed(block["w"])}

    return run


def _advance(models: dict[int, Candidate], trees: dict[int, list[tuple]], start: dict[int, float], round_: int) -> Callable:
    """Adds trees to the margins of a block's rows, which begin at ``start``, and draws the rows of the
    next tree, one bit for each; models without an entry in ``trees`` are dropped."""

    def run(block: dict) -> dict:
        old, margins, drawn = block.get("margins", {}), {}, {}
        for m, own in trees.items():
            margins[m] = old[m] if m in old else np.full(len(block["y"]), start[m])
            for levels, value in own:
                margins[m] = margins[m] + value.take(descend(block["bins"], levels))
            if models[m].subsample < 1:
                drawn[m] = np.packbits(sampled_rows(models[m], block["key"], round_))
        return block | {"margins": margins, "drawn": drawn}

    return run


def _of_parts(x: np.ndarray, block: dict, parts: Sequence[int]) -> np.ndarray:
    """The values of the rows of some parts; those of one part are a view."""
    own = [x[..., slice(*block["parts"][p])] for p in sorted(set(parts)) if p in block["parts"]]
    return own[0] if len(own) == 1 else np.concatenate(own, -1) if own else x[..., :0]


def _test_scores(margin: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    p = np.clip(probability(margin), 1e-15, 1 - 1e-15)
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p))
    at = np.clip((margin + RANGE) * (SCORES / 2 / RANGE), 0, SCORES - 1).astype(np.int64)
    return np.concatenate([[w @ loss, w @ ((margin > 0) == (y > 0)), w.sum()], np.bincount(at, w * y, SCORES), np.bincount(at, w * (1 - y), SCORES)])


def _partial_sums(models: dict[int, Candidate], grown: dict[int, list], sides: dict[int, np.ndarray], round_: int, last: bool) -> Callable:
    """Per partition: each model's histograms of the next level, and its scores (under ~model) before a first level.

    Below the root only one child of each node is added up: the one that ``sides`` names.
    """

    def run(blocks: Iterator[dict]) -> Iterator[dict[int, np.ndarray]]:
        total: dict[int, np.ndarray] = {}
        for block in blocks:
            rows = len(block["y"])
            parts: dict[tuple, tuple] = {}  # models with the same training parts share their columns
            for m, c in models.items():
                levels, margin, found = grown[m], block["margins"][m], {}
                if not levels:
                    found[~m] = _test_scores(*(_of_parts(x, block, c.test).astype(float) for x in (margin, block["y"], block["w"])))
                if not last:
                    if c.train not in parts:
                        parts[c.train] = (*(_of_parts(block[x], block, c.train) for x in ("bins", "y", "w")), {})
                    bins, y, w, places = parts[c.train]
                    features, margin, drawn = sampled_features(c, len(bins), round_), _of_parts(margin, block, c.train), None
                    if m in block["drawn"]:
                        drawn = _of_parts(np.unpackbits(block["drawn"][m], count=rows).view(bool), block, c.train)
                    if levels:
                        node = descend(bins, levels)
                        use = sides[m].astype(bool).take(node >> 1) == (node & 1)
                        use = np.flatnonzero(use if drawn is None else use & drawn)
                        g, h = _weighted(margin.take(use), y.take(use), w.take(use), c)
                        found[m] = histograms([bins[f].take(use) for f in features], node.take(use).astype(np.int64) >> 1, g, h, 2 ** (len(levels) - 1))
                    else:  # rows that are not drawn add zeros, which is faster than leaving them out
                        g, h = _weighted(margin, y, w, c)
                        if drawn is not None:
                            g, h = g * drawn, h * drawn
                        found[m] = np.empty((2, len(features), 1, BINS))
                        for i, f in enumerate(features.tolist()):
                            if f not in places:
                                places[f] = bins[f].astype(np.intp)
                            found[m][0, i, 0], found[m][1, i, 0] = np.bincount(places[f], g, BINS), np.bincount(places[f], h, BINS)
                total = _added(total, found)
        yield total

    return run


def _weighted(margin: np.ndarray, y: np.ndarray, w: np.ndarray, c: Candidate) -> tuple[np.ndarray, np.ndarray]:
    """g and h of training rows."""
    p = probability(margin)
    weight = w * np.where(y > 0, c.positive_weight, 1.0)
    return weight * (p - y), weight * p * (1 - p)


def _added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return a | {k: a[k] + x if k in a else x for k, x in b.items()}


def with_siblings(small: np.ndarray, parents: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Histograms of all nodes of a level from those of one child of each parent."""
    other = parents - small
    other[:, other[1] <= 1e-12 * parents[1]] = 0.0  # no row is left there, only rounding
    out = np.empty((2, small.shape[1], 2 * len(side), BINS))
    at = 2 * np.arange(len(side)) + side
    out[:, :, at], out[:, :, at ^ 1] = small, other
    return out


def _numeric(df: DataFrame, features: Sequence[str], categorical: Sequence[str], order: Column) -> list:
    """Features as doubles; a category becomes its place by the aggregate ``order``, an unknown one is missing."""
    out = []
    for c in features:
        if c not in categorical:
            out.append(F.col(c).cast("double"))
            continue
        rates = df.filter(F.col(c).isNotNull()).groupBy(c).agg(order.alias("rate")).orderBy("rate", c).limit(BINS).collect()
        if len(rates) >= BINS:
            raise ValueError(f"{c} has {BINS} or more categories; group the rare ones first")
        places = F.create_map(*[F.lit(v) for i, r in enumerate(rates) for v in (r[0], float(i))]) if rates else None
        out.append(F.lit(None).cast("double") if places is None else F.try_element_at(places, F.col(c)))
    return out


def fit_many(df: DataFrame, features: Sequence[str], label: str, models: Sequence[Candidate], rounds: int,
             watch: Callable[[int, dict[int, Score]], set[int]], *, key: str, part: str = "part",
             categorical: Sequence[str] = (), weight: str | None = None) -> None:
    """Fits all models round by round; they share the scans.

    ``part`` numbers the parts of the rows that the models name for training and testing. After
    each round ``watch(round, scores)`` gets the scores of the models still running, by index, and
    returns those to stop. Rows without a label or part are left out; ``weight`` multiplies
    gradients and scores.
    """
    spark, models = df.sparkSession, dict(enumerate(models))
    df = df.filter(F.col(label).isNotNull() & F.col(part).isNotNull())
    # categories are ordered by the labels that every model may see; without any, as between folds, by frequency
    shared = set.intersection(*(set(c.train) for c in models.values()))
    trained = df.filter(F.col(part).isin(sorted(shared or {p for c in models.values() for p in c.train})))
    columns = _numeric(trained, features, categorical, F.avg(label) if shared else F.count("*"))
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    flat = df.select(F.xxhash64(key).alias("key"), F.col(part).cast("int").alias("part"), F.col(label).cast("double").alias("y"),
                     F.coalesce(w, F.lit(0.0)).alias("w"), *[F.when(~F.isnan(x), x).alias(f"x{i}") for i, x in enumerate(columns)])
    quantiles = [i / (BINS - 2) for i in range(1, BINS - 2)]
    found = flat.agg(*[F.percentile_approx(f"x{i}", quantiles, 10_000) for i in range(len(features))]).first()
    edges = [np.arange(BINS - 2.0) if c in categorical else np.unique(np.array(e or [0.0], float)) for c, e in zip(features, found, strict=True)]
    means = {r.part: (r.a or 0.0, r.b or 0.0, r.n) for r in flat.groupBy("part").agg(F.sum(F.col("w") * F.col("y")).alias("a"), F.sum("w").alias("b"), F.count("*").alias("n")).collect()}
    start = []
    for c in models.values():
        a, b = (sum(means.get(p, (0, 0))[i] for p in c.train) for i in (0, 1))
        mean = min(max(a / b if b else 0.5, 1e-6), 1 - 1e-6)
        start.append(np.log(mean / (1 - mean)))

    # large blocks cost less for each row, but every task should get several
    block = int(np.clip(sum(n for *_, n in means.values()) // (4 * spark.sparkContext.defaultParallelism), *BLOCKS))
    folder = shared_dir(spark, "many_models")
    active, begin = dict(models), dict(enumerate(start))
    trees: dict[int, list[tuple]] = {m: [] for m in active}
    state = None
    try:
        stored = write_blocks(flat, _blocks(edges), folder, block)
        for r in range(rounds + 1):
            afresh = r % AFRESH == 0  # keeps the lineage short
            since = {m: trees[m] if afresh else trees[m][-1:] for m in active}
            old, state = state, (stored if afresh else state).map(_advance(models, since, begin, r))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            grown: dict[int, list] = {m: [] for m in active}
            below: dict[int, np.ndarray] = {}
            sides: dict[int, np.ndarray] = {}
            whole: dict[int, np.ndarray] = {}
            while growing := {m: c for m, c in active.items() if len(grown[m]) < c.depth}:
                first = not any(grown.values())
                sums = added_up(state, _partial_sums(growing, grown, sides, r, r == rounds), _added)
                if first and old is not None:
                    old.unpersist()
                if first and r:
                    stopped = watch(r, {m: _score(sums[~m]) for m in growing if ~m in sums})
                    active = {m: c for m, c in active.items() if m not in stopped}
                if r == rounds or not active:
                    break
                for m in growing.keys() & active.keys():
                    if m not in sums:  # no rows at all
                        del active[m]
                        continue
                    whole[m] = with_siblings(sums[m], whole[m], sides[m]) if m in sides else sums[m]
                    own = sampled_features(models[m], len(features), r)
                    found = best_splits(whole[m].reshape(2, -1, BINS), models[m].reg_lambda, models[m].min_child_weight)
                    level, below[m] = choose(found.reshape(len(own), -1, 7), own)
                    grown[m].append(level)
                    weight = below[m][:, 1].reshape(-1, 2)
                    sides[m] = (weight[:, 1] < weight[:, 0]).astype(np.int64)
            if r == rounds or not active:
                break
            for m, c in active.items():
                trees[m].append((grown[m], leaf_values(below[m], c)))
    finally:
        if state is not None:
            state.unpersist()
        remove_own(spark, [folder])


def _score(x: np.ndarray) -> Score:
    weight = max(x[2], 1e-300)
    return Score(x[0] / weight, x[1] / weight, x[3 : 3 + SCORES], x[3 + SCORES :])
