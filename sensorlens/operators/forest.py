"""Isolation forest: distributed growth and vectorised scoring.

Scoring looks up the leaves of all trees for a whole Arrow batch at once with
NumPy: the forest is a few dense arrays (trees x heap nodes) shipped once per
executor as a broadcast variable.  Its size is set by the model, not by the data, and is
checked when the model is loaded.  Scoring is a narrow transformation: it adds
columns without moving rows.

Growth draws, for every tree, a uniform sample of `psi` rows without
replacement from a hash-keyed pool of at most a few times
`n_estimators * psi` rows, so the whole table is read once and only the pool
is expanded per tree.  Trees, or the forests of groups, then grow in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.numeric import average_path_length, round_half_even
from sensorlens.functions.sampling import uniform_hash
from sensorlens.session import new_run_dir
from sensorlens.sources.model_store import NODES_SCHEMA, Forest

#: Size of the look-up tables that trees share when rows are scored, so that they stay in the processor's cache.
TABLE_BYTES = 8 << 20


def mean_path_lengths(
    Z: np.ndarray, feature: np.ndarray, cut: np.ndarray, leaf_path: np.ndarray, depth: int, chunk: int = 256
) -> np.ndarray:
    """Mean over trees of the path length of each row of Z (rows x features).

    At node i with feature f a row goes to 2i + 1 when z_f <= cut, else 2i + 2,
    and stops at a leaf; its path length there is the leaf's depth plus c(size).
    """
    return _mean_paths(Z, leaf_tables(feature, cut, leaf_path, depth, Z.shape[1]), chunk)


def _mean_paths(Z: np.ndarray, tables: Sequence[LeafTables], chunk: int = 256) -> np.ndarray:
    """Mean path length of each row, `chunk` rows at a time, so that the work arrays stay in cache."""
    out = np.zeros(Z.shape[0])
    for i in range(0, Z.shape[0], chunk):
        rows, total = np.ascontiguousarray(Z[i : i + chunk].T, dtype=np.float64), out[i : i + chunk]
        for group in tables:
            # added in tree order, so equal rows get equal scores
            for lengths in group.path_lengths(rows):
                total += lengths
    return out / sum(len(group.first) for group in tables)


@dataclass(frozen=True)
class LeafTables:
    """The leaves of some trees that a row can still reach, looked up by its value of each feature.

    A row with a value above a node's cut cannot reach the leaves left of that node. Of the leaves
    that no feature rules out, the leftmost is the row's own. So a row needs one look-up for each
    feature instead of one step for each level of each tree.

    Leaves are bits, 64 to a word. `reachable[f]` has the words that remain when none, one, two and
    so on of the ascending `cuts[f]` are below the value. The first words of all trees come first, in
    tree order; `further` has, for second and later words, their trees and the place of the first of
    them. `path` holds the path lengths of the leaves, those of a tree from `first` on.
    """

    cuts: list[np.ndarray]
    reachable: list[np.ndarray]
    further: list[tuple[np.ndarray, int]]
    first: np.ndarray
    path: np.ndarray

    def path_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Path length in each tree (trees x rows) of the rows with these feature columns."""
        left = self.reachable[0].take(self.cuts[0].searchsorted(columns[0]), axis=0)
        for cuts, reachable, values in zip(self.cuts[1:], self.reachable[1:], columns[1:]):
            left &= reachable.take(cuts.searchsorted(values), axis=0)
        # place of the lowest bit of each word, 64 if it has none
        lowest = np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1))
        leaf = lowest[:, : len(self.first)].astype(np.int64)
        for word, (trees, at) in enumerate(self.further, 1):
            before = leaf[:, trees]
            leaf[:, trees] = np.where(before == 64 * word, before + lowest[:, at : at + len(trees)], before)
        return self.path.take((leaf + self.first).T)


def leaf_tables(
    feature: np.ndarray, cut: np.ndarray, leaf_path: np.ndarray, depth: int, n_features: int, max_bytes: int = TABLE_BYTES
) -> list[LeafTables]:
    """Tables of all trees, in tree order; as many trees share one as `max_bytes` allows."""
    roots, feature, cut, path, following = _linked_nodes(feature, cut, leaf_path, depth)
    right, left = following[::2].tolist(), following[1::2].tolist()
    groups, n_rows, n_words = [[]], n_features, 0
    for root in roots.tolist():
        leaves, splits = _in_order(root, left, right)
        words = -(-len(leaves) // 64)
        if groups[-1] and 8 * (n_rows + len(splits)) * (n_words + words) > max_bytes:
            groups.append([])
            n_rows, n_words = n_features, 0
        groups[-1].append((leaves, splits))
        n_rows, n_words = n_rows + len(splits), n_words + words
    return [_group_tables(trees, feature, cut, path, n_features) for trees in groups]


def _in_order(root: int, left: Sequence[int], right: Sequence[int]) -> tuple[list[int], list[tuple[int, int, int]]]:
    """(leaves from left to right, splits) of a tree; a split is a node and the range of the leaves left of it."""
    leaves, splits = [], []

    def visit(node: int) -> None:
        if left[node] == node:
            leaves.append(node)
            return
        begin = len(leaves)
        visit(left[node])
        splits.append((node, begin, len(leaves)))
        visit(right[node])

    visit(root)
    return leaves, splits


def _group_tables(trees: Sequence[tuple], feature: np.ndarray, cut: np.ndarray, path: np.ndarray, n_features: int) -> LeafTables:
    n_words = [-(-len(leaves) // 64) for leaves, _ in trees]
    places, further, width = [[t] for t in range(len(trees))], [], len(trees)
    for word in range(1, max(n_words)):
        longer = [t for t, n in enumerate(n_words) if n > word]
        further.append((np.array(longer), width))
        for i, t in enumerate(longer):
            places[t].append(width + i)
        width += len(longer)

    # (node, word, leaves in that word that are left of the node)
    ruled_out = [
        (node, places[t][word], ((1 << min(end - 64 * word, 64)) - 1) & ~((1 << max(begin - 64 * word, 0)) - 1))
        for t, (_, splits) in enumerate(trees)
        for node, begin, end in splits
        for word in range(begin // 64, (end - 1) // 64 + 1)
    ]
    nodes = np.array([node for _, splits in trees for node, *_ in splits], np.int64)
    cuts, reachable = [], []
    row_of = {}
    for f in range(n_features):
        own = nodes[feature[nodes] == f]
        # a missing cut sends every row right, so it counts as one below all values
        own = own[np.lexsort((cut[own], ~np.isnan(cut[own])))]
        row_of.update({node: (f, i + 1) for i, node in enumerate(own.tolist())})
        cuts.append(cut[own])
        reachable.append(np.full((len(own) + 1, width), ~np.uint64(0)))
    for node, place, bits in ruled_out:
        f, row = row_of[node]
        reachable[f][row, place] &= ~np.uint64(bits)
    for f in range(n_features):
        np.bitwise_and.accumulate(reachable[f], axis=0, out=reachable[f])
        missing = int(np.isnan(cuts[f]).sum())
        cuts[f], reachable[f] = cuts[f][missing:], reachable[f][missing:]

    sizes = [64 * n for n in n_words]
    first = np.cumsum([0, *sizes[:-1]])
    lengths = np.zeros(sum(sizes))
    for start, (leaves, _) in zip(first, trees):
        lengths[start : start + len(leaves)] = path[leaves]
    return LeafTables(cuts, reachable, further, first, lengths)


def _linked_nodes(feature: np.ndarray, cut: np.ndarray, leaf_path: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """(root of each tree, feature, cut, path length, next nodes) of the nodes that a row can reach.

    The heap layout is mostly gaps, which are left out. Entries
    2i and 2i + 1 of the next nodes are the right and left child of node i, or the leaf i itself.
    """
    n_trees, n_stored = feature.shape
    width = max((2 << depth) - 1, n_stored)
    inner = np.zeros((n_trees, width), bool)
    inner[:, :n_stored] = feature >= 0
    inner[:, (1 << depth) - 1 :] = False
    reached = np.zeros((n_trees, width), bool)
    reached[:, 0] = True
    for level in range(depth):
        first, end = (1 << level) - 1, (2 << level) - 1
        reached[:, end : 2 * end + 1] = np.repeat(reached[:, first:end] & inner[:, first:end], 2, axis=1)
    number = np.cumsum(reached.ravel()).reshape(reached.shape) - 1
    tree, node = np.nonzero(reached)
    goes_on = inner[tree, node]
    left = np.where(goes_on, 2 * node + 1, node)
    following = np.stack([number[tree, left + goes_on], number[tree, left]], axis=1).ravel()
    stored = np.minimum(node, n_stored - 1)
    return (
        number[:, 0],
        np.where(goes_on, feature[tree, stored], 0).astype(np.int64),
        cut[tree, stored].astype(np.float64),
        leaf_path[tree, stored].astype(np.float64),
        following,
    )


def mean_path_column(spark, forest: Forest, zcols: Sequence[str]) -> Column:
    """Column with each row's mean path length under `forest`, from its z columns."""
    payload = spark.sparkContext.broadcast(
        (forest.feature.astype(np.int32), forest.cut, forest.leaf_path(), forest.depth)
    )

    @F.pandas_udf("double")
    def mean_path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        tables = leaf_tables(*payload.value, len(zcols))
        for z in batches:
            yield pd.Series(_mean_paths(z.to_numpy(dtype=np.float64), tables))

    return mean_path(F.struct(*[F.col(c) for c in zcols]))


def raw_score_column(mean_path: Column | str, psi: int) -> Column:
    """2 ^ (-mean path / c(psi)), rounded to 12 decimals so engines agree on ties."""
    mp = F.col(mean_path) if isinstance(mean_path, str) else mean_path
    return round_half_even(F.pow(F.lit(2.0), -mp / F.lit(average_path_length(psi))), 12)


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple[int, int | None, float | None, int]]:
    """One isolation tree over the rows of X, as (node_id, feature, cut, size) in heap layout.

    A node splits on a feature chosen uniformly among those not constant in it,
    at a cut drawn uniformly between that feature's min and max; `<= cut` goes
    left.  It is a leaf at the depth limit, with one row, or when every feature
    is constant.
    """
    out: list[tuple[int, int | None, float | None, int]] = []
    stack = [(0, np.arange(X.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size = int(len(idx))
        if depth >= max_depth or size <= 1:
            out.append((node, None, None, size))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.nonzero(hi > lo)[0]
        if len(candidates) == 0:
            out.append((node, None, None, size))
            continue
        f = int(rng.choice(candidates))
        cut = float(rng.uniform(lo[f], hi[f]))
        left = sub[:, f] <= cut
        out.append((node, f, cut, size))
        stack.append((2 * node + 2, idx[~left], depth + 1))
        stack.append((2 * node + 1, idx[left], depth + 1))
    return sorted(out)


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def enough_candidates(psi: Column) -> Column:
    """Mean number of random candidates that leaves a tree short of psi rows in about one of 10^12 draws."""
    return psi + 9 * F.sqrt(psi)


def draw_tree_samples(
    z: DataFrame,
    key_cols: Sequence[str],
    n_estimators: int,
    max_samples: int,
    seed: int,
    by: Sequence[str] = (),
    oversample: float = 4.0,
) -> DataFrame:
    """For each group and tree, a uniform sample of psi = min(max_samples, n) rows.

    Returns the rows tagged with `tree_id` and `psi` (plus the group columns).
    A row enters the pool with a hash-keyed probability sized to give about
    `oversample * n_estimators * psi` pool rows per group; each tree then
    keeps the psi pool rows with the smallest per-tree hash.  If a tree comes
    up short (very unlikely), the draw is repeated with a larger pool.
    """
    by = list(by)
    first_oversample = oversample
    spark = z.sparkSession
    path = new_run_dir(spark, "group_sizes")
    z.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).write.parquet(path)
    sizes = spark.read.parquet(path).withColumn("psi", F.least(F.col("_n"), F.lit(max_samples)).cast("int"))
    n_groups = sizes.count()
    if not n_groups:
        raise ValueError("cannot grow trees on an empty table")
    while True:
        pool_p = F.least(F.lit(1.0), F.lit(float(oversample * n_estimators)) * F.col("psi") / F.col("_n"))
        candidates = F.lit(oversample / first_oversample) * enough_candidates(F.col("psi"))
        pick_p = F.least(F.lit(1.0), candidates / (F.col("_pool_p") * F.col("_n")))
        rates = sizes.withColumn("_pool_p", pool_p).withColumn("_pick_p", pick_p).drop("_n")
        if by:
            tagged = z.join(rates, by, "inner")
        else:
            tagged = z.withColumns({c: F.lit(v) for c, v in rates.collect()[0].asDict().items()})
        pool = tagged.where(uniform_hash(seed, *key_cols) < F.col("_pool_p"))
        pairs = pool.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_estimators - 1))))
        pairs = pairs.withColumn("_u", uniform_hash(seed + 1, F.col("tree_id"), *key_cols))
        pairs = pairs.where(F.col("_u") < F.col("_pick_p"))
        order = Window.partitionBy(*by, "tree_id").orderBy("_u", *key_cols)
        sample = (
            pairs.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= F.col("psi"))
            .drop("_pool_p", "_pick_p", "_u", "_rank")
            .checkpoint()
        )
        per_tree = sample.groupBy(*by, "tree_id").agg(F.count(F.lit(1)).alias("n"), F.first("psi").alias("psi"))
        if per_tree.where(F.col("n") == F.col("psi")).count() == n_groups * n_estimators:
            return sample
        if oversample >= 1e6:
            raise RuntimeError("could not draw tree samples")
        oversample *= 8.0


def grow_forest(
    z: DataFrame,
    zcols: Sequence[str],
    key_cols: Sequence[str],
    n_estimators: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Grow `n_estimators` isolation trees per group of `by` on the standardised columns `zcols`.

    Returns the nodes (group columns, tree_id, node_id, feature, cut, size).
    A group's trees grow in one task, from n_estimators * psi rows at most, psi
    being the size of a root; without groups each tree grows on its own.
    """
    by = list(by)
    sample = draw_tree_samples(z, key_cols, n_estimators, max_samples, seed, by)
    zcols = list(zcols)
    out_schema = T.StructType([z.schema[c] for c in by] + list(NODES_SCHEMA.fields))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        group = tuple(pdf[c].iloc[0] for c in by)
        codes = [zlib.crc32(repr(v).encode()) for v in group]
        pdf = pdf.sort_values(["tree_id", *key_cols])
        X, trees = pdf[zcols].to_numpy(dtype=np.float64), pdf["tree_id"].to_numpy()
        starts = np.flatnonzero(np.diff(trees, prepend=-1))
        nodes = []
        for a, b in zip(starts, [*starts[1:], len(trees)]):
            rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(trees[a]), *codes])
            nodes += [(int(trees[a]), *node) for node in grow_tree(X[a:b], rng, depth_limit(b - a))]
        frame = pd.DataFrame(nodes, columns=["tree_id", "node_id", "feature", "cut", "size"])
        for c, v in zip(by, group):
            frame[c] = v
        frame["feature"] = frame["feature"].astype("Int32")
        frame["cut"] = frame["cut"].astype("float64")
        return frame[[*by, "tree_id", "node_id", "feature", "cut", "size"]]

    # A group's trees grow together: handing trees over one by one costs more than the growth.
    together = by or ["tree_id"]
    return sample.select(*by, "tree_id", *key_cols, *zcols).groupBy(*together).applyInPandas(grow, out_schema)
