"""K-Means on Spark, many fits at once.

Choosing a cluster count, checking stability across seeds and keeping the best of
several starts all need many independent fits of the same points.  They advance
together here: every Lloyd iteration is one Spark job in which each task assigns
its points to the nearest centre of every active fit and returns one small array of
sums per (fit, cluster), which are added up in the order of the partitions.  Matrix
products serve all fits of a size at once until assignments settle; plain distances
then confirm each fit.  The
points stay partitioned and cached on the executors, packed so that a task reads
them without parsing rows again.

Two starts are offered:

* ``kmeans_plus_plus`` seeding, one distributed pass per centre, sampling points
  with probability proportional to their squared distance by the exponential-race
  trick (the point with the smallest ``-log(u) / d²`` wins);
* ``value_ordered`` starting groups for the reproducible variant: points ranked by
  a value score are cut into k equal groups whose means are the first centres.

A fit stops when no point changes cluster (detected from per-cluster counts and an
order-independent checksum of the assignment) or at the iteration cap.  Final
labels are computed by a Spark expression against a broadcast array of centres.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from shoplens.functions.shipping import ship_module
from shoplens.functions.windows import global_rank
from shoplens.session import cut_lineage

ship_module(__name__)

# Most points of a cached partition, and the fewest that are worth a task of their own.
ROWS_PER_PARTITION = 250_000
ROWS_PER_TASK = 4_096

# Distances that a task holds at a time: few enough for a core's cache.
PRODUCT_CELLS = 1 << 17

# Far more than fits of customers need (tens), also at many millions of points.
MOST_ITERATIONS = 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer: a well-spread 64-bit hash of unsigned integers."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniform numbers in (0, 1) per (id, salt)."""
    with np.errstate(over="ignore"):
        h = _mix(ids.astype(np.int64).view(np.uint64) ^ _mix(np.array([salt], dtype=np.uint64))[0])
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _checksum_weight(ids: np.ndarray) -> np.ndarray:
    return (_mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(44)).astype(np.int64)


@dataclass
class Fit:
    """One K-Means fit: its key, cluster count and current state."""
    key: tuple
    k: int
    salt: int
    group: int | None = None
    centres: np.ndarray | None = None
    counts: np.ndarray | None = None
    checksum: int | None = None
    inertia: float | None = None
    iterations: int = 0
    converged: bool = False
    last_used: np.ndarray | None = None

    def advance(self, counts: np.ndarray, checksum: int, sums: np.ndarray, defined: np.ndarray) -> None:
        """Take in what one pass found per cluster: move the centres, or stop if no point changed cluster."""
        self.iterations += 1
        self.last_used = self.centres.copy()
        self.converged = self.counts is not None and np.array_equal(counts, self.counts) and checksum == self.checksum
        self.counts, self.checksum = counts, checksum
        if not self.converged:
            self.centres[defined > 0] = sums[defined > 0] / defined[defined > 0]


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties to the lower index) and the squared distance.

    A missing coordinate adds nothing to a distance.
    """
    columns = [np.ascontiguousarray(column) for column in x.T]
    unknown = [np.flatnonzero(np.isnan(column)) for column in columns]
    # The same few arrays serve all centres: new ones for each would take most of the time.
    nearest, d, apart = (np.empty(len(x)) for _ in range(3))
    idx, moved, closer = np.zeros(len(x), dtype=np.int32), np.empty(len(x), dtype=np.int32), np.empty(len(x), dtype=bool)
    for j, centre in enumerate(centres):
        total = d if j else nearest
        for i, (column, c, missing) in enumerate(zip(columns, centre, unknown)):
            part = apart if i else total
            np.subtract(column, c, out=part)
            part[missing] = 0.0
            np.multiply(part, part, out=part)
            if i:
                np.add(total, part, out=total)
        if j:
            np.less(d, nearest, out=closer)
            np.multiply(closer, np.int32(j), out=moved)
            np.maximum(idx, moved, out=idx)  # later centres have higher numbers
            np.minimum(nearest, d, out=nearest)
    return idx.astype(np.int64), nearest


def _cluster_sums(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The sum of ``rows`` per cluster for many fits with equally many centres, by matrix products.

    A row holds a point's values (0 where missing), 1 or 0 for each value that is known or missing, and
    whatever else is to be summed.  ``centres`` has the shape (fits, clusters, values).
    """
    fits, k, dim = centres.shape
    # Squared distances less the point's own square, relative to the last centre.
    terms = np.concatenate([-2 * centres, centres ** 2], axis=2).transpose(1, 0, 2)
    terms = (terms[:-1] - terms[-1]).reshape(-1, 2 * dim)
    sums = np.zeros((k, fits, rows.shape[1]))
    at_once = min(4_096, max(64, PRODUCT_CELLS // (k * fits)))
    for first in range(0, len(rows), at_once):
        part = rows[first:first + at_once]
        d = (terms @ part[:, :2 * dim].T).reshape(k - 1, fits, len(part))
        own = d == np.minimum(d.min(axis=0, initial=0.0), 0.0)
        taken = own[:1].any(axis=0)
        for chosen in own[1:]:  # ties go to the lower cluster
            np.greater(chosen, taken, out=chosen)
            np.logical_or(taken, chosen, out=taken)
        sums[:-1] += (own.reshape((k - 1) * fits, len(part)).astype(np.float64) @ part).reshape(sums[:-1].shape)
    sums[-1] = rows.sum(axis=0) - sums[:-1].sum(axis=0)
    return sums.transpose(1, 0, 2)


class BatchKMeans:
    """Advance many K-Means fits over the same points together.

    ``points`` has an integer id column and numeric feature columns.  A NULL feature adds
    nothing to distances and is left out of the means, so every point gets a cluster.
    """

    def __init__(self, points: DataFrame, id_col: str, features: list[str], group_col: str | None = None):
        self.id_col = id_col
        self.features = features
        self.group_col = group_col
        group = F.col(group_col).cast("int") if group_col else F.lit(0)
        selected = points.select(F.col(id_col).cast("long").alias("_id"), group.alias("_g"),
                                 *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])
        # Every iteration is one job over the cached points: size the partitions by
        # rows so that tiny inputs run as one task and all others use the whole cluster.
        rows = selected.count()
        cores = points.sparkSession.sparkContext.defaultParallelism
        parts = max(1, -(-rows // ROWS_PER_PARTITION), min(cores, rows // ROWS_PER_TASK))
        # The points are stored with a short plan, so that each iteration plans in
        # constant time instead of re-analysing the history of the features.
        self.points = cut_lineage(selected.repartition(parts)).persist(StorageLevel.MEMORY_AND_DISK)
        self.dim = dim = len(features)

        def packed(batches):
            frames = [pdf for pdf in batches if len(pdf)]
            if frames:
                pdf = pd.concat(frames, ignore_index=True)
                columns = [pdf["_id"].to_numpy().astype(np.int64).view(np.float64), pdf["_g"], *[pdf[f"_x{i}"] for i in range(dim)]]
                yield pd.DataFrame({"block": [np.stack([np.asarray(c, dtype=np.float64) for c in columns]).tobytes()]})

        self.blocks = (self.points.mapInPandas(packed, "block binary").rdd.map(lambda row: bytes(row["block"]))
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def release(self):
        self.blocks.unpersist()
        self.points.unpersist()

    # -- distributed passes -------------------------------------------------
    def _run(self, fn, merge):
        """What ``fn(ids, x, groups)`` finds in each partition, merged in the order of the partitions."""
        rows = self.dim + 2

        def found(block):
            columns = np.frombuffer(block, dtype=np.float64).reshape(rows, -1)
            return fn(columns[0].view(np.int64), columns[2:].T, columns[1])
        return self.blocks.map(found).reduce(merge)

    def _seed_step(self, fits: list[Fit], step: int) -> None:
        """Choose centre ``step`` of every fit that still needs one (k-means++)."""
        todo = [(j, f) for j, f in enumerate(fits) if step < f.k]
        if not todo:
            return
        state = [(j, f.salt, f.group, None if f.centres is None else f.centres[:step].copy()) for j, f in todo]
        dim = self.dim

        def pick(all_ids, all_x, groups):
            best_of = {}
            for j, salt, group, centres in state:
                sel = slice(None) if group is None else groups == group
                ids, x = all_ids[sel], all_x[sel]
                if len(ids) == 0:
                    continue
                u = _uniform(ids, salt * 1000003 + step)
                if centres is None or len(centres) == 0:
                    key = u
                else:
                    _, d2 = _nearest(x, centres)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                best = int(np.argmin(key))
                best_of[j] = (float(key[best]), int(ids[best])), x[best].copy()
            return best_of

        def lower(a, b):
            return a | {j: c for j, c in b.items() if j not in a or c[0] < a[j][0]}

        for j, (_, chosen) in self._run(pick, lower).items():
            f, c = fits[j], np.nan_to_num(chosen)
            if f.centres is None:
                f.centres = np.zeros((f.k, dim))
            f.centres[step] = c

    def seed_plus_plus(self, fits: list[Fit]) -> None:
        for step in range(max(f.k for f in fits)):
            self._seed_step(fits, step)

    def approach(self, fits: list[Fit]) -> None:
        """Bring fits to where no assignment changes, all fits of a size at once by matrix products.

        The products round differently from plain distances, so ``lloyd`` has the last word on each fit.
        """
        dim = self.dim
        for _ in range(MOST_ITERATIONS):
            batches: dict[tuple, list[Fit]] = {}
            for f in fits:
                if not f.converged:
                    batches.setdefault((f.group, f.k), []).append(f)
            if not batches:
                break
            state = [(group, np.stack([f.centres for f in batch])) for (group, _), batch in batches.items()]

            def assign(ids, x, groups):
                known = ~np.isnan(x)
                rows = np.column_stack([np.where(known, x, 0.0), known, np.ones(len(x)), _checksum_weight(ids)])
                members = {group: rows if group is None else rows[groups == group] for group, _ in state}
                return [_cluster_sums(members[group], centres) for group, centres in state]

            found = self._run(assign, lambda a, b: [x + y for x, y in zip(a, b)])
            for batch, totals in zip(batches.values(), found):
                for f, total in zip(batch, totals):
                    f.advance(total[:, -2].astype(np.int64), int(total[:, -1] @ np.arange(1, f.k + 1)), total[:, :dim], total[:, dim:2 * dim])
        for f in fits:
            f.counts, f.checksum, f.converged = None, None, False

    def lloyd(self, fits: list[Fit], max_iter: int | None = None) -> list[Fit]:
        """Lloyd iterations until no assignment changes, or up to ``max_iter`` of them.

        Without ``max_iter``, fits that still change after MOST_ITERATIONS raise an error: rounding
        can make a point swing between two centres for ever.
        """
        dim = self.dim
        for _ in range(MOST_ITERATIONS if max_iter is None else max_iter):
            active = [(j, f) for j, f in enumerate(fits) if not f.converged]
            if not active:
                break
            state = [(f.group, f.centres.copy()) for _, f in active]
            most = max(f.k for _, f in active)

            def assign(all_ids, all_x, groups):
                totals = np.zeros((len(state), 3 + 2 * dim, most))
                members = {}  # the points of a group serve all fits of it
                for total, (group, centres) in zip(totals, state):
                    if group not in members:
                        sel = slice(None) if group is None else groups == group
                        x = np.asfortranarray(all_x[sel])
                        known = ~np.isnan(x)
                        members[group] = x, np.where(known, x, 0.0), known, known.all(axis=0), _checksum_weight(all_ids[sel])
                    x, values, known, complete, w = members[group]
                    if len(x) == 0:
                        continue
                    idx, d2 = _nearest(x, centres)
                    k = len(centres)
                    total[0, :k] = np.bincount(idx, minlength=k)
                    total[1, :k] = np.bincount(idx, d2, k)
                    total[2, :k] = np.bincount(idx, w, k) * np.arange(1, k + 1)
                    for i in range(dim):
                        total[3 + i, :k] = np.bincount(idx, values[:, i], k)
                        total[3 + dim + i, :k] = total[0, :k] if complete[i] else np.bincount(idx, known[:, i], k)
                return totals

            for (_, f), total in zip(active, self._run(assign, np.add)):
                part = total[:, :f.k]
                f.inertia = float(part[1].sum())
                f.advance(part[0].astype(np.int64), int(part[2].sum()), part[3:3 + dim].T, part[3 + dim:].T)
        if max_iter is None and not all(f.converged for f in fits):
            raise RuntimeError(f"K-Means did not settle within {MOST_ITERATIONS} iterations")
        return fits

    def run(self, fits: list[Fit], max_iter: int | None = None) -> list[Fit]:
        """Seed (k-means++) the fits that have no centres and iterate all to convergence."""
        if any(f.centres is None for f in fits):
            self.seed_plus_plus(fits)
        if max_iter is None:
            self.approach(fits)
        return self.lloyd(fits, max_iter)

    # -- labels ---------------------------------------------------------------
    def labels(self, fits: dict[tuple, np.ndarray], key_cols: list[str]) -> DataFrame:
        """Label every point under each given set of centres.

        ``fits`` maps a key tuple (named by ``key_cols``) to its centres.  Returns
        key columns, the id, cluster_id and the centre's coordinates; ties go to
        the lower cluster id.
        """
        spark = self.points.sparkSession
        dim = self.dim
        rows = [(*key, [(ci, *map(float, c)) for ci, c in enumerate(centres)]) for key, centres in fits.items()]
        centre_type = "array<struct<cid:int," + ",".join(f"c{i}:double" for i in range(dim)) + ">>"
        key_types = ", ".join(f"{c} int" for c in key_cols)
        table = spark.createDataFrame(rows, f"{key_types}, centres {centre_type}")

        def dist(c):
            total = None
            for i in range(dim):
                term = F.coalesce(F.pow(F.col(f"_x{i}") - c[f"c{i}"], 2), F.lit(0.0))
                total = term if total is None else total + term
            return total

        best = F.array_min(F.transform("centres", lambda c: F.struct(dist(c).alias("d"), c["cid"].alias("cid"),
                                                                     *[c[f"c{i}"].alias(f"c{i}") for i in range(dim)])))
        labelled = self.points.crossJoin(F.broadcast(table)).select(*key_cols, "_id", best.alias("b"),
                                                                    *[f"_x{i}" for i in range(dim)])
        return labelled.select(*key_cols, F.col("_id").alias(self.id_col), F.col("b.cid").alias("cluster_id"),
                               *[F.col(f"b.c{i}").alias(f"centre_{i}") for i in range(dim)],
                               *[F.col(f"_x{i}").alias(f"point_{i}") for i in range(dim)])


    def grouped_labels(self, centres_by_group: dict[int, np.ndarray]) -> DataFrame:
        """Label every point with the nearest centre of its own group's fit."""
        spark = self.points.sparkSession
        dim = self.dim
        rows = [(int(g), [(ci, *map(float, c)) for ci, c in enumerate(cent)])
                for g, cent in centres_by_group.items()]
        st = "struct<cid:int," + ",".join(f"c{i}:double" for i in range(dim)) + ">"
        table = spark.createDataFrame(rows, f"_g int, centres array<{st}>")

        def dist(c):
            return sum(F.coalesce((F.col(f"_x{i}") - c[f"c{i}"]) ** 2, F.lit(0.0)) for i in range(dim))

        best = F.array_min(F.transform("centres", lambda c: F.struct(dist(c).alias("d"), c["cid"].alias("cid"))))
        return (self.points.join(F.broadcast(table), "_g")
                .select(F.col("_g").alias(self.group_col or "group"), F.col("_id").alias(self.id_col),
                        best["cid"].alias("cluster_id")))

    def label_arrays(self, runs: dict[int, list[np.ndarray]]) -> DataFrame:
        """Per point and k, the array of its cluster ids under each run's centres.

        Runs travel as one small broadcast table, so every point labels itself
        for all runs in place, without a shuffle.
        """
        spark = self.points.sparkSession
        dim = self.dim
        rows = [(int(k), [[(ci, *map(float, c)) for ci, c in enumerate(cent)] for cent in cents])
                for k, cents in runs.items()]
        st = "struct<cid:int," + ",".join(f"c{i}:double" for i in range(dim)) + ">"
        table = spark.createDataFrame(rows, f"k int, runs array<array<{st}>>")

        def dist(c):
            return sum(F.coalesce((F.col(f"_x{i}") - c[f"c{i}"]) ** 2, F.lit(0.0)) for i in range(dim))

        labels = F.transform("runs", lambda r: F.array_min(
            F.transform(r, lambda c: F.struct(dist(c).alias("d"), c["cid"].alias("cid"))))["cid"])
        return (self.points.crossJoin(F.broadcast(table))
                .select("k", F.col("_id").alias(self.id_col), labels.alias("labels")))


def best_of_starts(points: BatchKMeans, ks: list[int], seeds: list[int], n_init: int = 20,
                   max_iter: int | None = None, groups: list[int] | None = None) -> dict[tuple, Fit]:
    """For every (k, seed), K-Means++ with ``n_init`` starts; keep the lowest
    within-cluster sum of squares among starts whose clusters are all non-empty.

    With ``groups``, every group of points gets its own fits, keyed (k, seed, group).
    """
    group_list = groups if groups is not None else [None]
    fits = [Fit(key=(k, seed, s, g), k=k, salt=(seed * 7919 + k) * 1009 + s, group=g)
            for g in group_list for k in ks for seed in seeds for s in range(n_init)]
    points.run(fits, max_iter=max_iter)
    best: dict[tuple, Fit] = {}
    for f in fits:
        k, seed, _, g = f.key
        key = (k, seed) if groups is None else (k, seed, g)
        full = f.counts is not None and bool((f.counts > 0).all())
        cur = best.get(key)
        score = (not full, f.inertia)
        if cur is None or score < (not bool((cur.counts > 0).all()), cur.inertia):
            best[key] = f
    return best


def value_ordered_start(points: BatchKMeans, score: F.Column, k: int) -> Fit:
    """A fit whose starting centres are the means of k equal groups of points ranked
    by (score, id); the groups also count as the assignment before the first pass."""
    scored = points.points.withColumn("_v", score)
    held: list[DataFrame] = []
    ranked = global_rank(scored, [F.col("_v"), F.col("_id")], "_r", held)
    n = points.points.count()
    group = F.floor(F.lit(k) * F.col("_r") / F.lit(n)).cast("int")

    @F.pandas_udf("long")
    def weight(ids: pd.Series) -> pd.Series:
        return pd.Series(_checksum_weight(ids.to_numpy()))

    means = (ranked.withColumn("g", group)
             .groupBy("g")
             .agg(*[F.avg(f"_x{i}").alias(f"m{i}") for i in range(points.dim)],
                  F.count(F.lit(1)).alias("cnt"),
                  F.sum(weight("_id") * (F.col("g") + 1)).alias("chk"))
             .orderBy("g").collect())
    for df in held:
        df.unpersist()
    fit = Fit(key=(k,), k=k, salt=0, centres=np.zeros((k, points.dim)), counts=np.zeros(k, dtype=np.int64),
              checksum=0)
    for row in means:
        fit.centres[row["g"]] = [row[f"m{i}"] for i in range(points.dim)]
        fit.counts[row["g"]] = row["cnt"]
        fit.checksum += int(row["chk"])
    return fit
