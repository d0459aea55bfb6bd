"""Forecasts of many boosted trees for blocks of rows.

MLlib walks every tree of every horizon for one row before it takes the next,
so each node is fetched from memory anew.  Here a block of rows goes through
one tree after the other, level by level.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel

_NODE = re.compile(r"^ *(?:If \(feature (\d+) <= (\S+)\)|(Else) |Predict: (\S+)|(Tree) )", re.MULTILINE)

# Rows that go through a tree together: few enough to stay in a core's cache.
_BLOCK = 2048


@dataclass
class TreeTable:
    """The nodes of all trees, one array for each property.  Children are counted
    from their tree's root; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray  # two a node: at most the threshold, above it
    value: np.ndarray  # of leaves, times the tree's weight
    roots: np.ndarray
    first: np.ndarray  # each model's first tree
    depth: int

    @classmethod
    def of(cls, models: list[GBTRegressionModel]) -> "TreeTable":
        feature, threshold, children, value, roots, first, depth = [], [], [], [], [], [], 0
        for model in models:
            first.append(len(roots))
            weights = iter(model.treeWeights)
            weight, open_nodes = 0.0, []
            # MLlib lists the nodes of a tree in depth-first order
            for split, limit, other, leaf, tree in _NODE.findall(model.toDebugString):
                node = len(feature)
                if tree:
                    weight, open_nodes = float(next(weights)), []
                    roots.append(node)
                elif other:
                    children[2 * open_nodes.pop() + 1] = node - roots[-1]
                else:
                    feature.append(int(split or 0))
                    threshold.append(float(limit or 0))
                    value.append(weight * float(leaf or 0))
                    own = node - roots[-1]
                    children += [own, own] if leaf else [own + 1, -1]
                    if split:
                        open_nodes.append(node)
            depth = max(depth, *(t.depth for t in model.trees))
        return cls(np.array(feature), np.array(threshold), np.array(children), np.array(value), np.array(roots), np.array(first), depth)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """One prediction a model for each row of features.  The trees are added
        up one by one, so a row's sum doesn't depend on the rows beside it."""
        out = np.zeros((len(self.first), len(rows)))
        ends = [*self.roots[1:], len(self.feature)]
        models = np.searchsorted(self.first, np.arange(len(self.roots)), side="right") - 1
        for at in range(0, len(rows), _BLOCK):
            block = np.ascontiguousarray(rows[at:at + _BLOCK].T)
            n = block.shape[1]
            place, flat = np.arange(n), block.ravel()
            for model, root, end in zip(models, self.roots, ends):
                column, threshold = self.feature[root:end] * n, self.threshold[root:end]
                children = self.children[2 * root:2 * end]
                node = np.zeros(n, dtype=np.intp)
                for _ in range(self.depth):
                    above = flat.take(column.take(node) + place) > threshold.take(node)
                    node = children.take(2 * node + above)
                out[model, at:at + n] += self.value[root:end].take(node)
        return out.T
