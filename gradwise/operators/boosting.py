"""Second-order gradient boosting of histogram trees on Spark.

Fitting
-------
Numeric features are cut once into right-closed quantile bins (exact
percentiles at k / max_bin, repeated edges merged); category features use one
code per category. The binned rows are written once as blocks of arrays and cached
together with the running margin. Each tree grows level by level; per level one
job sums gradient g, Hessian h and row count per (node, feature, bin). That
histogram is bounded by nodes x features x bins, whatever the number of rows, and
it is the only thing collected: the split scan over it runs on the driver in NumPy.

Split rule: gain = 0.5 (S(GL, HL) + S(GR, HR) - S(G, H)) - gamma with
S(G, H) = T(G)^2 / (H + lambda) and T the L1 soft threshold; a split is valid when
both children carry at least min_child_weight Hessian and gain > 0. Missing
values are tried on both sides and the better side is stored. Category
features order their categories by G / H and try every prefix as the left set.
Leaf weight: -T(G) / (H + lambda), clipped by max_delta_step, and inside the
bounds a monotone constraint passes down. The stored leaf value includes eta.

A threshold is the upper edge of a bin, so training rows reach their node by bin
just as new rows do by value.

Scoring
-------
``margin_sql`` renders the ensemble as one SQL expression (base plus a CASE tree
per tree), which runs inside whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwise.functions.blocks import added_up, narrowed, write_blocks
from gradwise.functions.columns import dlit, hash_below, sigmoid
from gradwise.operators.binning import quantile_edges
from gradwise.operators.trees import route_sql
from gradwise.session import remove_own, shared_dir

FORMAT_VERSION = 1
_TIE = 1e-12


@dataclass
class BoostParams:
    """Booster settings; defaults follow the usual second-order boosting defaults."""

    objective: str = "logistic"  # 'logistic', 'squared' or 'asymmetric'
    rounds: int = 10
    max_depth: int = 6
    eta: float = 0.3
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    max_bin: int = 256
    max_delta_step: float = 0.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = 0
    penalty: float = 10.0  # under-prediction factor of the asymmetric objective
    monotone: dict = field(default_factory=dict)  # feature -> +1 or -1
    checkpoint_every: int = 20  # rounds after which margins are worked out afresh from the stored rows

    def replace(self, **kw) -> "BoostParams":
        d = asdict(self)
        d.update(kw)
        return BoostParams(**d)


# ---------------------------------------------------------------- objectives

def gradients(objective: str, y: Column, margin: Column, penalty: float = 10.0) -> tuple[Column, Column]:
    """(g, h) of a loss at the margin, as column expressions."""
    if objective == "logistic":
        p = sigmoid(margin)
        return p - y, p * (F.lit(1.0) - p)
    if objective == "squared":
        return margin - y, F.lit(1.0)
    if objective == "asymmetric":
        under = y > margin
        return (F.when(under, F.lit(penalty) * (margin - y)).otherwise(margin - y),
                F.when(under, F.lit(penalty)).otherwise(F.lit(1.0)))
    raise ValueError(f"unknown objective {objective}")


def gradient_arrays(objective: str, y: np.ndarray, margin: np.ndarray, penalty: float = 10.0) -> tuple[np.ndarray, np.ndarray]:
    """(g, h) of a loss at the margin, as arrays."""
    if objective == "logistic":
        with np.errstate(over="ignore"):
            p = 1.0 / (1.0 + np.exp(-margin))
        return p - y, p * (1.0 - p)
    if objective == "squared":
        return margin - y, np.ones_like(y)
    if objective == "asymmetric":
        factor = np.where(y > margin, penalty, 1.0)
        return factor * (margin - y), factor
    raise ValueError(f"unknown objective {objective}")


def base_margin(objective: str, mean_y: float) -> float:
    if objective == "logistic":
        p = min(max(mean_y, 1e-15), 1 - 1e-15)
        return math.log(p / (1 - p))
    return float(mean_y)


def soft_threshold(G, alpha: float):
    return np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0)


def leaf_weight(G, H, p: BoostParams):
    w = -soft_threshold(G, p.reg_alpha) / (H + p.reg_lambda)
    if p.max_delta_step > 0:
        w = np.clip(w, -p.max_delta_step, p.max_delta_step)
    return w


def split_score(G, H, p: BoostParams):
    t = soft_threshold(G, p.reg_alpha)
    return t * t / (H + p.reg_lambda)


def split_gain(GL, HL, GR, HR, p: BoostParams):
    G, H = GL + GR, HL + HR
    return 0.5 * (split_score(GL, HL, p) + split_score(GR, HR, p) - split_score(G, H, p)) - p.gamma


# ---------------------------------------------------------------- model

@dataclass
class BoostedModel:
    features: list
    categories: dict  # category feature -> list of categories (its codes are the positions)
    edges: dict  # numeric feature -> bin edges
    objective: str
    base_margin: float
    trees: list  # list of {node_id: node dict}
    params: dict
    best_iteration: int | None = None

    def n_trees(self, limit: int | None = None) -> int:
        n = len(self.trees) if limit is None else min(limit, len(self.trees))
        return n

    def tree_sql(self, t: int) -> str:
        return route_sql(self.trees[t], lambda n: dlit(n["value"]), categories=self.categories)

    def margin_sql(self, limit: int | None = None) -> str:
        parts = [dlit(self.base_margin)] + [self.tree_sql(t) for t in range(self.n_trees(limit))]
        return "(" + " + ".join(parts) + ")"

    def margin(self, limit: int | None = None) -> Column:
        return F.expr(self.margin_sql(limit))

    def link(self, margin: Column) -> Column:
        return sigmoid(margin) if self.objective == "logistic" else margin

    def predict(self, df: DataFrame, limit: int | None = None) -> DataFrame:
        """Adds margin, probability (or prediction for regression) columns."""
        m = df.withColumn("margin", self.margin(limit))
        if self.objective == "logistic":
            return m.withColumn("probability", sigmoid(F.col("margin"))).withColumn(
                "prediction", (F.col("probability") > 0.5).cast("int"))
        return m.withColumn("prediction", F.col("margin"))

    def staged_margins(self) -> Column:
        """Array of the margin after each round (element r - 1 after round r)."""
        contribs = F.array(*[F.expr(self.tree_sql(t)) for t in range(len(self.trees))])
        return F.slice(F.aggregate(
            contribs, F.array(F.lit(self.base_margin)),
            lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v))), 2, len(self.trees))

    def truncated(self, n: int) -> "BoostedModel":
        return BoostedModel(self.features, self.categories, self.edges, self.objective, self.base_margin,
                            self.trees[:n], self.params, None)

    # ---- node table and persistence

    def node_rows(self) -> list[tuple]:
        out = []
        for t, tree in enumerate(self.trees):
            for n in sorted(tree.values(), key=lambda d: d["node_id"]):
                out.append((t, n["node_id"], n["depth"], n.get("feature"), n.get("threshold"),
                            n.get("left_categories"), bool(n.get("missing_left", False)), n.get("left_id"),
                            n.get("right_id"), float(n["value"]) if "value" in n else None, n.get("gain"),
                            float(n["cover"]), int(n["n"])))
        return out

    NODE_SCHEMA = ("tree_id int, node_id int, depth int, feature string, threshold double, "
                   "left_categories array<string>, missing_left boolean, left_id int, right_id int, value double, "
                   "gain double, cover double, n_rows bigint")

    def nodes_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.node_rows(), self.NODE_SCHEMA)

    def metadata(self) -> dict:
        return {"format_version": FORMAT_VERSION, "kind": "boosted_trees", "objective": self.objective,
                "base_margin": self.base_margin, "features": self.features, "categories": self.categories,
                "edges": self.edges, "params": self.params, "best_iteration": self.best_iteration}

    def save(self, spark, path: str) -> None:
        """Writes the node table (Parquet) and the metadata (one JSON line) under ``path``."""
        self.nodes_frame(spark).coalesce(1).write.mode("error").parquet(f"{path}/nodes")
        spark.createDataFrame([(json.dumps(self.metadata()),)], "meta string").coalesce(1).write.mode(
            "error").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark, path: str) -> "BoostedModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").collect()[0][0])
        if meta.get("kind") != "boosted_trees":
            raise ValueError(f"{path} does not hold a boosted tree model")
        trees: dict[int, dict[int, dict]] = {}
        # the node table of one model: bounded by trees x nodes per tree
        for r in spark.read.schema(cls.NODE_SCHEMA).parquet(f"{path}/nodes").collect():
            n = {"node_id": r["node_id"], "depth": r["depth"], "cover": r["cover"], "n": r["n_rows"]}
            if r["feature"] is not None:
                n.update(feature=r["feature"], threshold=r["threshold"], missing_left=r["missing_left"],
                         left_id=r["left_id"], right_id=r["right_id"], gain=r["gain"])
                if r["left_categories"] is not None:
                    n["left_categories"] = list(r["left_categories"])
            else:
                n["value"] = r["value"]
            trees.setdefault(r["tree_id"], {})[r["node_id"]] = n
        return cls(meta["features"], meta["categories"], meta["edges"], meta["objective"], meta["base_margin"],
                   [trees[t] for t in sorted(trees)], meta["params"], meta.get("best_iteration"))


# ---------------------------------------------------------------- binning

def fit_bins(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], max_bin: int = 256):
    """Bin edges of the numeric features and the sorted categories of the others."""
    edges = quantile_edges(df, list(numeric), max_bin) if numeric else {}
    cats: dict[str, list] = {}
    if categorical:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in categorical])).alias("s"))
        # distinct categories: a handful per column
        for r in long.select("s.*").where(F.col("v").isNotNull()).distinct().collect():
            cats.setdefault(r["f"], []).append(r["v"])
        cats = {c: sorted(cats.get(c, [])) for c in categorical}
    return edges, cats


def _category_code(feature: str, values: Sequence[str]) -> Column:
    """Place of a value among the known categories; null when missing or unknown."""
    if not values:
        return F.lit(None).cast("int")
    m = F.create_map(*[v for i, c in enumerate(values) for v in (F.lit(c), F.lit(i))])
    return F.try_element_at(m, F.col(feature).cast("string"))


def _binned(features: Sequence[str], edges: Mapping, cats: Mapping, width: int) -> Callable:
    """Turns rows into arrays; a bin is right-closed and counts from 1, 0 stands for missing."""
    kind = np.min_scalar_type(width)

    def run(table: pa.Table) -> dict[str, np.ndarray]:
        bins = np.zeros((len(features), len(table)), kind)
        for own, name in zip(bins, features, strict=True):
            x = table.column(name).to_numpy().astype(float)
            place = x if name in cats else np.searchsorted(np.array((edges.get(name) or [])[1:-1], float), x)
            own[:] = np.where(np.isnan(x), 0, place + 1)
        block = {"bins": bins, "y": narrowed(table.column("__y").to_numpy()), "w": narrowed(table.column("__w").to_numpy())}
        if "__drawn" in table.column_names:  # one bit for each row and tree
            drawn = table.column("__drawn").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            block["drawn"] = np.packbits(drawn.reshape(len(table), -1).T, axis=1)
        return block

    return run


# ---------------------------------------------------------------- split scan

def _scan_node(hist: dict, feats: Sequence[int], names: Sequence[str], cats: Mapping, edges: Mapping,
               G: float, H: float, bounds: tuple[float, float], p: BoostParams, learn_missing: bool = True):
    """Best split of one node from its per-feature histograms.

    ``hist[f]`` is (bins, g, h, n) arrays for feature index f, bin -1 for missing.
    Returns a dict describing the split, or None."""
    best = None
    lo, hi = bounds
    for f in feats:
        if f not in hist:
            continue
        bins, g, h, n = hist[f]
        miss = bins < 0
        Gm, Hm, Nm = g[miss].sum(), h[miss].sum(), n[miss].sum()
        bins, g, h, n = bins[~miss], g[~miss], h[~miss], n[~miss]
        if len(bins) == 0:
            continue
        name = names[f]
        is_cat = name in cats
        if is_cat:
            order = np.lexsort((bins, g / np.where(h > 0, h, np.inf)))
        else:
            order = np.argsort(bins, kind="stable")
        bins, g, h, n = bins[order], g[order], h[order], n[order]
        GL, HL, NL = np.cumsum(g), np.cumsum(h), np.cumsum(n)
        sides = [(True, Gm, Hm, Nm), (False, 0.0, 0.0, 0)] if (learn_missing and Nm > 0) else [(False, 0.0, 0.0, 0)]
        for miss_left, gm, hm, nm in sides:
            gl, hl, nl = GL + gm, HL + hm, NL + nm
            gr, hr, nr = G - gl, H - hl, (NL[-1] + Nm) - nl
            valid = (hl >= p.min_child_weight) & (hr >= p.min_child_weight) & (nl > 0) & (nr > 0)
            if not is_cat:
                valid[-1] = valid[-1] & (nr[-1] > 0) & (Nm > 0) & (not miss_left)
            gain = split_gain(gl, hl, gr, hr, p)
            mono = p.monotone.get(name, 0)
            if mono:
                wl = np.clip(leaf_weight(gl, hl, p), lo, hi)
                wr = np.clip(leaf_weight(gr, hr, p), lo, hi)
                valid &= (wl <= wr) if mono > 0 else (wl >= wr)
            valid &= gain > 0
            if not valid.any():
                continue
            idx = np.flatnonzero(valid)
            k = idx[np.argmax(gain[idx])]
            cand = {"gain": float(gain[k]), "fidx": f, "feature": name, "pos": int(k), "missing_left": miss_left,
                    "GL": float(gl[k]), "HL": float(hl[k]), "NL": int(nl[k]),
                    "GR": float(gr[k]), "HR": float(hr[k]), "NR": int(nr[k])}
            if is_cat:
                cand["left_categories"] = sorted(cats[name][int(b)] for b in bins[: k + 1])
                cand["rank"] = 0
                cand["left_bins"] = bins[: k + 1]
            else:
                # a feature with one distinct value has one edge: only missing rows part from it
                cand["threshold"] = float(edges[name][min(int(bins[k]) + 1, len(edges[name]) - 1)])
                cand["rank"] = int(bins[k])
                cand["left_bins"] = np.arange(int(bins[k]) + 1)
            if best is None or _better(cand, best):
                best = cand
    return best


def _better(a: dict, b: dict) -> bool:
    """Higher gain wins; gains within the tie tolerance go to the lower feature
    index, then the lower bin, then missing-left."""
    if a["gain"] > b["gain"] + _TIE * abs(b["gain"]):
        return True
    if b["gain"] > a["gain"] + _TIE * abs(a["gain"]):
        return False
    return (a["fidx"], a["rank"], not a["missing_left"]) < (b["fidx"], b["rank"], not b["missing_left"])


@dataclass
class _Routes:
    """A tree as arrays: for each split its node, feature, the bins that go left and the node that
    they go to, which the right one follows; the value of each leaf."""

    splits: list[tuple[int, int, np.ndarray, int]]
    value: np.ndarray

    @classmethod
    def of(cls, nodes: dict[int, dict], names: Sequence[str], width: int) -> "_Routes":
        splits, value = [], np.zeros(len(nodes))
        for i, n in sorted(nodes.items()):
            value[i] = n.get("value", 0.0)
            if n.get("feature") is not None:
                left = np.zeros(width, bool)
                left[n["left_bins"] + 1] = True
                left[0] = n["missing_left"]
                splits.append((i, names.index(n["feature"]), left, n["left_id"]))
        return cls(splits, value)

    def node(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row. A split is compared with the whole column of its feature, which takes
        a fraction of the time of looking up the split of each row."""
        kind = np.min_scalar_type(len(self.value))
        node = np.zeros(bins.shape[1], kind)
        for i, feature, left, child in self.splits:
            last = int(left[1:].sum())
            if left[1 : last + 1].all():  # the first bins go left
                right = bins[feature] > last
                if not left[0]:
                    right |= bins[feature] == 0
            else:
                right = ~left.take(bins[feature])
            # a child's number is above its parent's
            node += (node == i) * (right + kind.type(child - i))
        return node


def _advance(trees: Sequence[_Routes], base: float) -> Callable:
    """Adds the trees to a block's margin, which starts at ``base``."""

    def run(block: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        margin = block["margin"] if "margin" in block else np.full(len(block["y"]), base)
        for tree in trees:
            margin = margin + tree.value.take(tree.node(block["bins"]))
        return block | {"margin": margin}

    return run


def _partition_sums(tree: _Routes, wanted: Sequence[int], feats: Sequence[int], width: int, round_: int, gradient: Callable) -> Callable:
    """Adds up g, h and rows by [feature, node, bin] over one partition, a block at a time; the
    size of the sums does not depend on the rows."""
    places = np.full(len(tree.value), -1)
    places[list(wanted)] = np.arange(len(wanted))

    def run(blocks: Iterator[dict[str, np.ndarray]]) -> Iterator[np.ndarray]:
        cells = len(wanted) * width
        total = np.zeros((3, len(feats), cells))
        for block in blocks:
            bins, y, w = block["bins"], block["y"], block["w"]
            place = places.take(tree.node(bins))
            use = place >= 0
            if "drawn" in block:
                use &= np.unpackbits(block["drawn"][round_], count=len(y)) > 0
            use = np.flatnonzero(use)
            weight = w.take(use).astype(float)
            g, h = (x * weight for x in gradient(y.take(use).astype(float), block["margin"].take(use)))
            start = place.take(use) * width
            for i, f in enumerate(feats):
                at = start + bins[f].take(use)
                for sums, x in zip(total, (g, h, None), strict=True):
                    sums[i] += np.bincount(at, x, cells)
        yield total.reshape(3, len(feats), len(wanted), width)

    return run


def _feature_sample(n: int, rate: float, seed: int, round_: int) -> list[int]:
    if rate >= 1.0:
        return list(range(n))
    k = max(1, int(math.floor(rate * n + 1e-9)))
    rng = np.random.default_rng([seed, round_])
    return sorted(int(i) for i in rng.choice(n, size=k, replace=False))


class _Frame:
    """The watched rows and their running margin.

    The rows are written once as a table under the session's shared folder and read
    back. Every ``every`` rounds the running margin is written the same way, which cuts
    the lineage; in between, each round adds one projection over a persisted frame.
    """

    def __init__(self, df: DataFrame, every: int):
        self.spark = df.sparkSession
        self.base = shared_dir(self.spark, "boosting")
        self.every = max(1, every)
        self.steps = 0
        self.df = self._write(df, 0).persist()

    def _write(self, df: DataFrame, step: int) -> DataFrame:
        path = f"{self.base}/state-{step}"
        df.write.mode("error").parquet(path)
        self.written = getattr(self, "written", []) + [path]
        return self.spark.read.parquet(path)

    def update(self, margin: Column) -> None:
        old = self.df
        new = old.withColumn("__margin", margin)
        self.steps += 1
        if self.steps % self.every == 0:
            new = self._write(new, self.steps).persist()
            new.count()
            # the frame now starts from the newest snapshot; older ones are no longer read
            stale, self.written = self.written[:-1], self.written[-1:]
            old.unpersist(blocking=True)
            remove_own(self.spark, stale)
            self.df = new
            return
        self.df = new.persist()
        old.unpersist(blocking=False)

    def close(self) -> None:
        self.df.unpersist(blocking=True)
        remove_own(self.spark, getattr(self, "written", []))


def fit(df: DataFrame, features: Sequence[str], label: str, params: BoostParams, *,
        categorical: Sequence[str] = (), weight: str | Column | None = None, key: str | None = None,
        gradient_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None,
        base: float | None = None, bins=None, learn_missing: bool = True, watched: DataFrame | None = None,
        after_round: Callable[[int, DataFrame], bool] | None = None,
        until: Callable[[BoostedModel], bool] | None = None) -> BoostedModel:
    """Fits a boosted tree ensemble.

    ``weight`` multiplies g and h (zero-weight rows add nothing). ``key`` seeds
    the per-tree row sample, so samples do not depend on partitioning.
    ``gradient_fn(labels, margins)`` replaces the objective's gradients, array by array;
    ``bins`` reuses fitted (edges, categories). After each round ``after_round(round, scored)``
    gets the rows of ``watched`` with the current margin and probability, and ``until`` the
    model so far; the fit ends where either returns True.
    """
    p = params
    if p.subsample < 1.0 and key is None:
        raise ValueError("row subsampling needs a key column")
    features = list(features)
    categorical = [c for c in features if c in set(categorical)]
    numeric = [c for c in features if c not in set(categorical)]
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("double")
    rows = df.where(F.col(label).isNotNull()).select(
        *[F.col(c) for c in dict.fromkeys([*features, *([key] if key else [])])],
        F.col(label).cast("double").alias("__y"), w.alias("__w")).persist()
    edges, cats = bins if bins is not None else fit_bins(rows, numeric, categorical, p.max_bin)
    if base is None:
        s = rows.agg(F.sum(F.col("__w") * F.col("__y")).alias("a"), F.sum("__w").alias("b")).collect()[0]
        base = base_margin(p.objective if gradient_fn is None else "squared", (s["a"] or 0.0) / (s["b"] or 1.0))
    width = 1 + max(_nbins(c, cats, edges) for c in features)
    flat = rows.select("__y", F.coalesce("__w", F.lit(0.0)).alias("__w"),
                       *[(_category_code(c, cats[c]) if c in cats else F.col(c).cast("double")).alias(c) for c in features],
                       *([F.array(*[hash_below(f"row{p.seed}:{r}", key, p.subsample) for r in range(p.rounds)]).alias("__drawn")] if p.subsample < 1.0 else []))
    gradient = gradient_fn or (lambda y, margin: gradient_arrays(p.objective, y, margin, p.penalty))
    folder = shared_dir(df.sparkSession, "boosting")
    seen = _Frame(watched.withColumn("__margin", F.lit(float(base))), p.checkpoint_every) if after_round else None
    model = BoostedModel(features, cats, edges, p.objective, float(base), [], asdict(p))
    grown: list[_Routes] = []
    state = None
    try:
        stored = write_blocks(flat, _binned(features, edges, cats, width), folder)
        rows.unpersist()
        for r in range(p.rounds):
            afresh = r % max(1, p.checkpoint_every) == 0  # keeps the lineage short
            old, state = state, (stored if afresh else state).map(_advance(grown if afresh else grown[-1:], float(base)))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            feats = _feature_sample(len(features), p.colsample_bytree, p.seed, r)

            def sums(nodes: dict[int, dict], wanted: Sequence[int]) -> np.ndarray:
                return added_up(state, _partition_sums(_Routes.of(nodes, features, width), wanted, feats, width, r, gradient))

            tree = _grow(sums, features, cats, edges, feats, p, learn_missing)
            grown.append(_Routes.of(tree, features, width))
            for n in tree.values():
                n.pop("left_bins", None)
            model.trees.append(tree)
            if old is not None:
                old.unpersist()
            if seen:
                seen.update(F.col("__margin") + F.expr(model.tree_sql(r)))
                scored = seen.df.withColumnRenamed("__margin", "margin")
                if after_round(r + 1, scored.withColumn("probability", model.link(F.col("margin")))):
                    break
            if until and until(model):
                break
        return model
    finally:
        if state is not None:
            state.unpersist()
        remove_own(df.sparkSession, [folder])
        if seen:
            seen.close()


@dataclass
class History:
    """Values measured after every round, and the rule that ends a fit.

    ``measure`` turns the scored rows into named values: any metric of the user's own. With
    ``stop_on``, the name of a value to be maximised, the fit ends once ``patience`` rounds in
    a row bring none above the best so far. Pass it to ``fit`` as ``after_round``.
    """

    measure: Callable[[DataFrame], Mapping[Hashable, float | None]]
    stop_on: Hashable | None = None
    patience: int = 20
    rounds: list[Mapping[Hashable, float | None]] = field(default_factory=list)
    best_round: int | None = None
    best_value: float | None = None

    def __call__(self, round_: int, scored: DataFrame) -> bool:
        self.rounds.append(self.measure(scored))
        if self.stop_on is None:
            return False
        value = self.rounds[-1][self.stop_on]
        if value is not None and (self.best_value is None or value > self.best_value):
            self.best_round, self.best_value = round_, value
        return round_ - (self.best_round or 0) >= self.patience


def _nbins(name: str, cats: Mapping, edges: Mapping) -> int:
    if name in cats:
        return max(1, len(cats[name]))
    return max(1, len(edges.get(name) or []) - 1)


def _to_sparse(dense: dict) -> dict:
    out = {}
    for f, (g, h, n) in dense.items():
        idx = np.flatnonzero(n > 0)
        if len(idx):
            out[f] = (idx - 1, g[idx], h[idx], n[idx])
    return out


def _grow(sums: Callable[[dict, Sequence[int]], np.ndarray], features, cats, edges, feats, p: BoostParams,
          learn_missing: bool) -> dict[int, dict]:
    """Grows one tree level by level. Below the root only the smaller child of
    each split is aggregated; its sibling's histogram is the parent's minus it."""
    nodes: dict[int, dict] = {0: {"node_id": 0, "depth": 0, "bounds": (-math.inf, math.inf)}}
    frontier = [0]
    next_id = 1
    dense: dict[int, dict] = {}
    pairs: list[tuple[int, int, int]] = []  # (parent, left, right)
    for depth in range(p.max_depth):
        if depth == 0:
            wanted = [0]
        else:
            wanted = [l if nodes[l]["N"] <= nodes[r]["N"] else r for _, l, r in pairs]
        got = sums(nodes, wanted)
        level = {nid: {f: tuple(got[:, i, k]) for i, f in enumerate(feats)} for k, nid in enumerate(wanted)}
        for parent, l, r in pairs:
            small, big = (l, r) if l in level else (r, l)
            level[big] = {f: tuple(a - b for a, b in zip(dense[parent][f], level[small][f])) for f in feats}
        dense = level
        new_frontier, new_pairs = [], []
        for nid in frontier:
            node = nodes[nid]
            hn = _to_sparse(dense[nid])
            if not hn:
                node.setdefault("G", 0.0)
                node.setdefault("H", 0.0)
                node.setdefault("N", 0)
                continue
            any_f = next(iter(hn.values()))
            if "G" not in node:
                node.update(G=float(any_f[1].sum()), H=float(any_f[2].sum()), N=int(any_f[3].sum()))
            best = _scan_node(hn, feats, features, cats, edges, node["G"], node["H"], node["bounds"], p,
                              learn_missing)
            if best is None:
                continue
            left, right = next_id, next_id + 1
            next_id += 2
            node.update(feature=best["feature"], missing_left=best["missing_left"], left_id=left, right_id=right,
                        gain=best["gain"], left_bins=best["left_bins"])
            if "left_categories" in best:
                node["left_categories"] = best["left_categories"]
            else:
                node["threshold"] = best["threshold"]
            lo, hi = node["bounds"]
            lb, rb = (lo, hi), (lo, hi)
            mono = p.monotone.get(best["feature"], 0)
            if mono:
                wl = float(np.clip(leaf_weight(best["GL"], best["HL"], p), lo, hi))
                wr = float(np.clip(leaf_weight(best["GR"], best["HR"], p), lo, hi))
                mid = (wl + wr) / 2
                lb, rb = ((lo, mid), (mid, hi)) if mono > 0 else ((mid, hi), (lo, mid))
            nodes[left] = {"node_id": left, "depth": depth + 1, "bounds": lb, "G": best["GL"], "H": best["HL"],
                           "N": best["NL"]}
            nodes[right] = {"node_id": right, "depth": depth + 1, "bounds": rb, "G": best["GR"], "H": best["HR"],
                            "N": best["NR"]}
            new_frontier += [left, right]
            new_pairs.append((nid, left, right))
        if not new_frontier:
            break
        frontier, pairs = new_frontier, new_pairs
    for n in nodes.values():
        n["cover"] = float(n.get("H", 0.0))
        n["n"] = int(n.get("N", 0))
        if n.get("feature") is None:
            lo, hi = n["bounds"]
            wgt = float(np.clip(leaf_weight(n.get("G", 0.0), n.get("H", 0.0), p), lo, hi))
            n["value"] = p.eta * wgt
        for k in ("G", "H", "N", "bounds"):
            n.pop(k, None)
    return nodes


def monotone_by_name(features: Sequence[str]) -> dict[str, int]:
    """-1 for names containing cibil, score or income; else +1 for debt or utilization."""
    out = {}
    for f in features:
        low = f.lower()
        if any(t in low for t in ("cibil", "score", "income")):
            out[f] = -1
        elif any(t in low for t in ("debt", "utilization")):
            out[f] = 1
    return out
