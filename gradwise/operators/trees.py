"""Exact decision trees: split search over every observed value, grown level by level.

A split ``x <= t`` is tried at every distinct value ``t`` of every feature. Per
level, one aggregation over (node, feature, value) gives the sufficient
statistics of each candidate; a running total per (node, feature) in value order
gives the left side, the node totals give the right side. Only the winning split
of each (node, feature) is collected, so the driver sees a handful of rows per
node. Rows are routed to their node by an expression built from the splits so
far, so no per-row state is stored between levels.

Nodes are plain dicts: node_id, depth, n, value, impurity, and for split nodes
feature, threshold, left_id, right_id, gain. Child ids are handed out in order,
so deep trees never overflow a heap numbering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwise.functions.columns import dlit
from gradwise.functions.prefix import running_totals

# Candidates whose gain differs from the best by at most this share of it are ties.
TIE_TOLERANCE = 1e-12


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def route_sql(nodes: dict[int, dict], leaf_sql, node_id: int = 0, categories: Mapping[str, Sequence] | None = None) -> str:
    """SQL text that walks a row from ``node_id`` to a leaf and yields
    ``leaf_sql(leaf)``. Missing values, NaN and categories outside ``categories``
    (the known ones of each category feature) go to the side stored in
    ``missing_left`` (default right)."""
    node = nodes[node_id]
    if node.get("feature") is None:
        return leaf_sql(node)
    x = _q(node["feature"])
    missing_left = bool(node.get("missing_left"))
    if node.get("left_categories") is not None:
        side = set(node["left_categories"])
        if missing_left and categories:  # all but the right side's categories go left
            side = set(categories[node["feature"]]) - side
        listed = f"{x} IN ({', '.join(map(_text, sorted(side)))})" if side else "FALSE"
        left = f"({x} IS NULL OR {'NOT ' if categories else ''}{listed})" if missing_left else listed
    else:
        left = f"{x} <= {dlit(node['threshold'])}"
        if missing_left:
            left = f"({left} OR {x} IS NULL OR isnan({x}))"
    sides = [route_sql(nodes, leaf_sql, node[child], categories) for child in ("left_id", "right_id")]
    return f"(CASE WHEN {left} THEN {sides[0]} ELSE {sides[1]} END)"


def _text(value) -> str:
    """A category as an SQL literal."""
    if not isinstance(value, str):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def route(nodes: dict[int, dict], leaf_sql=lambda n: str(n["node_id"])) -> Column:
    return F.expr(route_sql(nodes, leaf_sql))


def leaf_value_sql(n: dict) -> str:
    return dlit(n["value"])


def _stat_columns(kind: str, y: str, classes: Sequence) -> dict[str, Column]:
    if kind == "variance":
        yv = F.col(y).cast("double")
        return {"s1": yv, "s2": yv * yv}
    return {f"c{i}": (F.col(y) == F.lit(c)).cast("double") for i, c in enumerate(classes)}


def _side_sse_sql(kind: str, prefix: str, n: str, k: int) -> str:
    """n x impurity of one side, as SQL over the side's sums."""
    if kind == "variance":
        return f"({prefix}s2 - try_divide({prefix}s1 * {prefix}s1, {n}))"
    squares = " + ".join(f"{prefix}c{i} * {prefix}c{i}" for i in range(k))
    return f"({n} - try_divide({squares}, {n}))"


def _node_summary(stats: dict, kind: str, classes: Sequence) -> tuple[float, float, float]:
    """(value, impurity, positive share) of a node from its sums."""
    n = stats["n"]
    if kind == "variance":
        mean = stats["s1"] / n
        return mean, max(stats["s2"] / n - mean * mean, 0.0), mean
    counts = [stats[f"c{i}"] for i in range(len(classes))]
    best = max(range(len(classes)), key=lambda i: (counts[i], -i))
    gini = 1.0 - sum((c / n) ** 2 for c in counts)
    share = counts[classes.index(1)] / n if 1 in classes else 0.0
    return classes[best], gini, share


def best_splits_by_node(rows: DataFrame, features: Sequence[str], y: str, kind: str, node: Column,
                        totals: dict[int, dict], classes: Sequence = ()) -> list[dict]:
    """Best split of every (node, feature): rows (node, feature, threshold,
    impurity) with impurity the weighted child impurity (n_L imp_L + n_R imp_R) / n.

    ``totals`` holds per node the sums n, s1, s2 (variance) or c0.. (gini) of its
    rows; only nodes listed there are searched.
    """
    spark = rows.sparkSession
    stats = _stat_columns(kind, y, classes)
    names = list(stats)
    items = F.array(*[F.struct(F.lit(i).alias("fidx"), F.col(f).cast("double").alias("x"))
                      for i, f in enumerate(features)])
    long = (
        rows.select(node.alias("node"), *[c.alias(k) for k, c in stats.items()], F.explode(items).alias("s"))
        .select("node", *names, "s.fidx", "s.x")
        .where(F.col("node").isin(list(totals)) & F.col("x").isNotNull())
    )
    agg = long.groupBy("node", "fidx", "x").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                *[F.sum(k).alias(k) for k in names])
    cum = running_totals(agg, [("x", True)], {f"l_{k}": F.col(k) for k in ["n", *names]}, group=["node", "fidx"])
    tot_rows = [(int(nid), *[float(t[k]) for k in ["n", *names]]) for nid, t in totals.items()]
    tot = spark.createDataFrame(tot_rows, "node int, " + ", ".join(f"t_{k} double" for k in ["n", *names]))
    # one row per searched node: a proven, tiny bound
    cand = cum.join(F.broadcast(tot), "node")
    cand = cand.where(F.col("l_n") < F.col("t_n"))
    for k in ["n", *names]:
        cand = cand.withColumn(f"r_{k}", F.col(f"t_{k}") - F.col(f"l_{k}"))
    k = len(classes)
    imp = f"({_side_sse_sql(kind, 'l_', 'l_n', k)} + {_side_sse_sql(kind, 'r_', 'r_n', k)}) / t_n"
    parent = f"({_side_sse_sql(kind, 't_', 't_n', k)}) / t_n"
    cand = cand.select("node", "fidx", "x", F.expr(imp).alias("imp"), F.expr(parent).alias("parent"))
    best = cand.groupBy("node", "fidx").agg(F.min("imp").alias("m"))
    tied = cand.join(best, ["node", "fidx"]).where(
        F.col("imp") - F.col("m") <= F.lit(TIE_TOLERANCE) * F.abs(F.col("parent") - F.col("m")))
    won = tied.groupBy("node", "fidx").agg(F.min("x").alias("t"), F.min_by("imp", "x").alias("imp"),
                                           F.first("parent").alias("parent")).collect()
    return [
        {"node": int(r["node"]), "fidx": int(r["fidx"]), "feature": features[int(r["fidx"])],
         "threshold": float(r["t"]), "impurity": float(r["imp"]), "parent": float(r["parent"])}
        for r in won
    ]


def pick_best(cands: list[dict]) -> dict | None:
    """The best candidate of one node: highest gain, ties (within the tolerance)
    to the first feature, then the lower threshold."""
    if not cands:
        return None
    m = min(c["impurity"] for c in cands)
    parent = cands[0]["parent"]
    tied = [c for c in cands if c["impurity"] - m <= TIE_TOLERANCE * abs(parent - m)]
    return min(tied, key=lambda c: (c["fidx"], c["threshold"]))


def node_sums(rows: DataFrame, y: str, kind: str, node: Column, classes: Sequence) -> dict[int, dict]:
    stats = _stat_columns(kind, y, classes)
    got = rows.select(node.alias("node"), *[c.alias(k) for k, c in stats.items()]).groupBy("node").agg(
        F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(k).alias(k) for k in stats]).collect()
    return {int(r["node"]): {k: float(r[k]) for k in ["n", *stats]} for r in got}


def label_classes(rows: DataFrame, y: str) -> list:
    """Distinct label values, ascending (a classifier's handful of classes)."""
    return sorted(r[0] for r in rows.select(y).where(F.col(y).isNotNull()).distinct().collect())


def grow_tree(rows: DataFrame, features: Sequence[str], y: str, kind: str = "variance",
              max_depth: int = 4, min_samples_split: int = 2, classes: Sequence | None = None) -> dict[int, dict]:
    """Grows an exact tree level by level. ``kind`` is 'variance' (leaf = mean)
    or 'gini' (leaf = majority class, ties to the smallest; ``share`` holds the
    share of label 1). Zero-gain splits are taken, as in the classic recursive
    builder; a node stays a leaf at max depth, below min_samples_split rows,
    with zero impurity, or with no valid split."""
    rows = rows.select(*features, y).where(F.col(y).isNotNull()).persist()
    try:
        if kind == "gini" and classes is None:
            classes = label_classes(rows, y)
        classes = list(classes or [])
        nodes: dict[int, dict] = {0: {"node_id": 0, "depth": 0}}
        frontier = [0]
        next_id = 1
        sums = node_sums(rows, y, kind, F.lit(0), classes)
        for depth in range(max_depth + 1):
            for nid in frontier:
                s = sums.get(nid)
                value, imp, share = _node_summary(s, kind, classes)
                nodes[nid].update(n=int(s["n"]), value=value, impurity=imp, share=share)
            open_nodes = {nid: sums[nid] for nid in frontier
                          if depth < max_depth and nodes[nid]["n"] >= min_samples_split and nodes[nid]["impurity"] > 0}
            if not open_nodes:
                break
            node_expr = route(nodes)
            found = best_splits_by_node(rows, features, y, kind, node_expr, open_nodes, classes)
            by_node: dict[int, list[dict]] = {}
            for c in found:
                by_node.setdefault(c["node"], []).append(c)
            new_frontier = []
            for nid in sorted(open_nodes):
                best = pick_best(by_node.get(nid, []))
                if best is None:
                    continue
                left, right = next_id, next_id + 1
                next_id += 2
                nodes[nid].update(feature=best["feature"], threshold=best["threshold"], left_id=left, right_id=right,
                                  gain=nodes[nid]["impurity"] - best["impurity"], split_impurity=best["impurity"])
                nodes[left] = {"node_id": left, "depth": depth + 1}
                nodes[right] = {"node_id": right, "depth": depth + 1}
                new_frontier += [left, right]
            if not new_frontier:
                break
            sums = node_sums(rows, y, kind, route(nodes), classes)
            frontier = new_frontier
        return nodes
    finally:
        rows.unpersist()


NODE_SCHEMA = ("node_id int, depth int, feature string, threshold double, left_id int, right_id int, "
               "n bigint, value double, impurity double, gain double")


def nodes_frame(spark, nodes: dict[int, dict]) -> DataFrame:
    """The node table of a fitted tree (one row per node)."""
    rows = [
        (n["node_id"], n["depth"], n.get("feature"), n.get("threshold"), n.get("left_id"), n.get("right_id"),
         n["n"], float(n["value"]), float(n["impurity"]), n.get("gain"))
        for n in sorted(nodes.values(), key=lambda d: d["node_id"])
    ]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def impurity_importance(nodes: dict[int, dict], features: Sequence[str]) -> list[tuple[str, float]]:
    """Per feature: sum over its split nodes of n x node impurity minus the
    children's n x impurity, scaled to sum to 1 when the total is positive."""
    raw = {f: 0.0 for f in features}
    for n in nodes.values():
        if n.get("feature") is not None:
            l, r = nodes[n["left_id"]], nodes[n["right_id"]]
            raw[n["feature"]] += n["n"] * n["impurity"] - l["n"] * l["impurity"] - r["n"] * r["impurity"]
    total = sum(raw.values())
    return [(f, raw[f] / total if total > 0 else 0.0) for f in features]
