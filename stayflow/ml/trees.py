"""Fitted decision trees as plain structures: load, evaluate, explain.

Spark ML persists a tree as Parquet rows of nodes (split feature and
threshold, children, prediction and training count).  Loading those rows
gives a small structure that can be turned into a native column expression
(nested `when` on the feature array, evaluated inside whole-stage codegen)
or explained with TreeSHAP on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Nodes indexed by id; children -1 for leaves.  Splits go left when x[f] <= threshold."""
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]
    count: list[float]

    def to_dict(self) -> dict:
        return self.__dict__.copy()

    @classmethod
    def from_dict(cls, d: dict) -> "Tree":
        return cls(**d)

    def is_leaf(self, n: int) -> bool:
        return self.left[n] < 0

    def leaves(self) -> list[int]:
        return [n for n in range(len(self.left)) if self.is_leaf(n)]


def _tree_from_rows(rows) -> Tree:
    n = max(r["id"] for r in rows) + 1
    t = Tree([-1] * n, [0.0] * n, [-1] * n, [-1] * n, [0.0] * n, [0.0] * n)
    for r in rows:
        i = r["id"]
        split = r["split"]
        if r["leftChild"] >= 0:
            if split["numCategories"] != -1:
                raise ValueError("categorical splits are not supported; encode categories as numbers")
            t.feature[i] = split["featureIndex"]
            t.threshold[i] = float(split["leftCategoriesOrThreshold"][0])
        t.left[i], t.right[i] = r["leftChild"], r["rightChild"]
        t.value[i] = float(r["prediction"])
        t.count[i] = float(r["rawCount"])
    return t


def load_tree(spark: SparkSession, path: str) -> Tree:
    """Nodes of a saved DecisionTreeRegressionModel (a few hundred rows at most)."""
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{path}/data").collect()]
    return _tree_from_rows(rows)


def load_ensemble(spark: SparkSession, path: str) -> tuple[list[Tree], list[float]]:
    """Trees and weights of a saved GBT model."""
    data = [r.asDict(recursive=True) for r in spark.read.parquet(f"{path}/data").collect()]
    meta = spark.read.parquet(f"{path}/treesMetadata").collect()
    weights = {int(r[0]): float(r[2]) for r in meta}
    by_tree: dict[int, list] = {}
    for r in data:
        by_tree.setdefault(r["treeID"], []).append(r["nodeData"])
    ids = sorted(by_tree)
    return [_tree_from_rows(by_tree[i]) for i in ids], [weights[i] for i in ids]


def tree_expression(tree: Tree, x: Column, leaf_values: dict[int, float] | None = None,
                    node: int = 0) -> Column:
    """The tree's output for the feature array `x` as a native expression.

    With `leaf_values`, leaves output those values instead of their own.
    """
    if tree.is_leaf(node):
        v = tree.value[node] if leaf_values is None else leaf_values.get(node, 0.0)
        return F.lit(float(v))
    go_left = x[tree.feature[node]] <= F.lit(tree.threshold[node])
    return F.when(go_left, tree_expression(tree, x, leaf_values, tree.left[node])) \
        .otherwise(tree_expression(tree, x, leaf_values, tree.right[node]))


def leaf_id_expression(tree: Tree, x: Column, node: int = 0) -> Column:
    """The id of the leaf that `x` reaches."""
    if tree.is_leaf(node):
        return F.lit(node)
    go_left = x[tree.feature[node]] <= F.lit(tree.threshold[node])
    return F.when(go_left, leaf_id_expression(tree, x, tree.left[node])) \
        .otherwise(leaf_id_expression(tree, x, tree.right[node]))


# --- TreeSHAP -------------------------------------------------------------

def _leaf_paths(tree: Tree):
    """For each leaf: its value and, per feature on its path, the splits taken."""
    out = []

    def walk(n, path):
        if tree.is_leaf(n):
            out.append((n, tree.value[n], list(path)))
            return
        f, thr, c = tree.feature[n], tree.threshold[n], tree.count[n]
        for child, is_left in ((tree.left[n], True), (tree.right[n], False)):
            frac = tree.count[child] / c if c > 0 else 0.0
            walk(child, path + [(f, thr, is_left, frac)])
    walk(0, [])
    return out


def _shapley_weights(p: int) -> np.ndarray:
    from math import factorial
    return np.array([factorial(s) * factorial(p - s - 1) / factorial(p) for s in range(p)])


def tree_shap(tree: Tree, X: np.ndarray) -> tuple[np.ndarray, float]:
    """Exact path-dependent Shapley values of one tree for rows X (n × m).

    Each leaf contributes the product game g(S) = v · Π_j (j∈S ? a_j : b_j)
    over the features on its path, where a_j says whether the row follows
    the path at feature j and b_j is the training share of that path; the
    Shapley value of a product game has a closed form through the
    polynomial Π (b_j + a_j t), evaluated here for all rows at once.
    Returns (phi, base) with base + phi.sum(1) equal to the tree output.
    """
    n, m = X.shape
    phi = np.zeros((n, m))
    base = 0.0
    for _, v, path in _leaf_paths(tree):
        feats: dict[int, tuple[np.ndarray, float]] = {}
        for f, thr, is_left, frac in path:
            follows = (X[:, f] <= thr) if is_left else (X[:, f] > thr)
            a, b = feats.get(f, (np.ones(n), 1.0))
            feats[f] = (a * follows, b * frac)
        keys = list(feats)
        p = len(keys)
        bprod = float(np.prod([feats[k][1] for k in keys])) if keys else 1.0
        base += v * bprod
        if p == 0:
            continue
        w = _shapley_weights(p)
        for i, fi in enumerate(keys):
            # Coefficients of Π_{j≠i} (b_j + a_j t), one polynomial per row.
            coef = np.zeros((n, p))
            coef[:, 0] = 1.0
            deg = 0
            for j, fj in enumerate(keys):
                if j == i:
                    continue
                a_j, b_j = feats[fj]
                nxt = coef * b_j
                nxt[:, 1:deg + 2] += coef[:, :deg + 1] * a_j[:, None]
                coef = nxt
                deg += 1
            a_i, b_i = feats[fi]
            phi[:, fi] += v * (a_i - b_i) * (coef @ w)
    return phi, base


def ensemble_shap(trees: list[Tree], weights: list[float], X: np.ndarray) -> tuple[np.ndarray, float]:
    phi = np.zeros(X.shape)
    base = 0.0
    for t, w in zip(trees, weights):
        p, b = tree_shap(t, X)
        phi += w * p
        base += w * b
    return phi, base


def ensemble_predict(trees: list[Tree], weights: list[float], X: np.ndarray) -> np.ndarray:
    out = np.zeros(X.shape[0])
    for t, w in zip(trees, weights):
        node = np.zeros(X.shape[0], dtype=int)
        for _ in range(len(t.left)):
            leaf = np.array([t.left[k] < 0 for k in node])
            if leaf.all():
                break
            f = np.array([t.feature[k] for k in node])
            thr = np.array([t.threshold[k] for k in node])
            go_left = X[np.arange(len(node)), np.maximum(f, 0)] <= thr
            nxt = np.where(go_left, [t.left[k] for k in node], [t.right[k] for k in node])
            node = np.where(leaf, node, nxt)
        out += w * np.array([t.value[k] for k in node])
    return out
