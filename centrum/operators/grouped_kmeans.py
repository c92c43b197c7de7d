"""Many independent k-means fits advanced together, one aggregation per round.

A "group" is whatever owns a model: a source, a (source, k) pair of an elbow
sweep, a clustering request. Points are ``(group..., _id, x array<double>)``;
the model state is one row per group ``(group..., k, centres, done, rounds)``.

Every round scans the points once: tasks assign them to the nearest centre of
their group and emit partial sums per group and centre they saw, which Spark
adds up, so a group holding a third of all rows is summed by all tasks in
parallel and never collected into one. The state holds models, not points: a
handful of centres per group. The driver updates it between rounds and sends it
to the tasks. More groups than :data:`GROUPS_AT_ONCE` are advanced slice by slice
through the same steps; a group's result depends on its own points alone.

Two update rules are offered:

* ``mean``: centres move to the mean of their points; a group stops once no
  centre moves more than ``tol`` (Euclidean) or after ``max_iter`` rounds.
  Together with :func:`kmeans_parallel_init` this follows MLlib's k-means
  (k-means|| start, 20 rounds, tolerance 1e-4) per group.
* ``fixed``: each coordinate becomes ``S / n / scale`` where ``S`` is the exact
  integer sum of ``floor(x * scale + 0.5)``; sums of integers do not depend on
  row order, so any engine reproduces the centres bit for bit.

Centres without points keep their previous value in both rules.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.columns import array_sq_dist
from centrum.session import output_path, ship_by_value

#: Groups whose models are advanced together; bounds what the driver and each task hold.
GROUPS_AT_ONCE = 50_000

CENTRES_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))


# ---------------------------------------------------------------- expressions

def nearest_of(x: str | Column, centres: str | Column, dims: int | None = None) -> Column:
    """``struct(dist2, cluster)`` of the nearest centre in an array of centres.

    Structs compare by distance first and index second, so ties go to the
    lower cluster number. With ``dims`` (every point and centre has exactly
    that many coordinates) the distance is written out term by term, one
    lambda per centre instead of nested array functions; the terms are added
    in the same order either way.
    """
    x = F.col(x) if isinstance(x, str) else x
    cs = F.col(centres) if isinstance(centres, str) else centres

    def dist(c):
        if dims is None:
            return array_sq_dist(x, c)
        d = (x[0] - c[0]) * (x[0] - c[0])
        for j in range(1, dims):
            d = d + (x[j] - c[j]) * (x[j] - c[j])
        return d

    return F.array_min(F.transform(cs, lambda c, i: F.struct(dist(c).alias("dist2"), i.alias("cluster"))))


def uniform(seed: int, salt: int, key: Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) per row key."""
    bits = F.xxhash64(F.lit(seed), F.lit(salt), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


# ---------------------------------------------------------------- state handling

def _group_cols(group) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


class GroupedKMeans:
    """Driver of the per-group rounds over one persisted point table."""

    def __init__(self, points: DataFrame, group, dims: int, n_groups: int | None = None,
                 fixed_dims: bool = False):
        self.fixed = dims if fixed_dims else None
        self.group = _group_cols(group)
        self.points = points.select(*self.group, "_id", "x")
        self.spark = points.sparkSession
        self.dims = dims
        if n_groups is None:
            n_groups = points.select(*self.group).distinct().count()
        self.slices = max(1, -(-n_groups // GROUPS_AT_ONCE))
        key_fields = [self.points.schema[c] for c in self.group]
        self._key_schema = T.StructType(key_fields)
        self._state_schema = T.StructType(key_fields + [
            T.StructField("k", T.IntegerType()), T.StructField("centres", CENTRES_TYPE),
            T.StructField("done", T.BooleanType()), T.StructField("rounds", T.IntegerType()),
            T.StructField("counts", T.ArrayType(T.LongType()))])

    # ---- model state

    def _key(self, row) -> tuple:
        return tuple(row[c] for c in self.group)

    def _rows(self, state: DataFrame) -> list[dict]:
        out = []
        for r in state.collect():
            d = r.asDict()
            cs = [list(c) for c in (d.get("centres") or [])]
            out.append({"key": self._key(d), "k": d.get("k"), "centres": cs,
                        "done": bool(d.get("done") or False), "rounds": int(d.get("rounds") or 0),
                        "counts": list(d.get("counts") or [0] * len(cs))})
        return out

    def _frame(self, rows: list[dict]) -> DataFrame:
        data = [(*r["key"], r["k"], r["centres"], r["done"], r["rounds"], r["counts"]) for r in rows]
        return self.spark.createDataFrame(data, self._state_schema)

    def _advance(self, groups: DataFrame, step) -> DataFrame:
        """Apply ``step`` (rows of state in, rows of state out) to all groups, one slice at a time."""
        if self.slices == 1:
            return self._frame(step(self._rows(groups)))
        path = output_path(self.spark, "grouped_kmeans")
        slice_of = F.pmod(F.xxhash64(*self.group), F.lit(self.slices))
        for at in range(self.slices):
            self._frame(step(self._rows(groups.where(slice_of == at)))).write.parquet(f"{path}/slice={at}")
        return self.spark.read.schema(self._state_schema).parquet(*[f"{path}/slice={at}" for at in range(self.slices)])

    def _round_sums(self, active: list[dict], update: str, scale: float) -> DataFrame:
        """Per group and nearest centre: point count and coordinate sums of one round.

        Each task assigns its Arrow batches of points with NumPy against the
        round's centres (a broadcast variable, sent once per executor) and emits
        one partial row per group and centre it saw; Spark then adds the
        partials up by group and centre. With ``update="fixed"`` the sums are
        of ``floor(x * scale + 0.5)`` as exact integers.
        """
        g, dims = self.group, self.dims
        centres = {r["key"]: np.array(r["centres"], dtype=float) for r in active}
        fixed = update == "fixed"
        cols = [*g, *[F.try_element_at("x", F.lit(j + 1)).alias(f"_x{j}") for j in range(dims)]]
        sum_type = T.LongType() if fixed else T.DoubleType()
        schema = T.StructType(list(self._key_schema.fields)
                              + [T.StructField("cluster", T.IntegerType()), T.StructField("_n", T.LongType())]
                              + [T.StructField(f"_s{j}", sum_type) for j in range(dims)])
        ship_by_value()
        shared = self.spark.sparkContext.broadcast(centres)
        partial = self.points.select(*cols).mapInPandas(
            lambda it: _partial_sums(it, g, dims, shared.value, fixed, scale), schema)
        aggs = [F.sum("_n").alias("_n")]
        for j in range(dims):
            s_j = F.col(f"_s{j}").cast("decimal(38,0)") if fixed else F.col(f"_s{j}")
            aggs.append(F.sum(s_j).alias(f"_s{j}"))
        return partial.groupBy(*g, "cluster").agg(*aggs), shared

    def _grow(self, rows: list[dict], order: Column, target, max_rounds: int) -> None:
        """Append to each group, least ``order`` first, distinct points not yet among its centres.

        One pass: every batch proposes, per group, its first ``wanted + held``
        distinct points by ``order`` (enough to skip the ones already held);
        Spark merges the proposals and keeps as many per group, so the driver
        receives a few points per model however many readings there are.
        """
        g, dims = self.group, self.dims
        wanted = {r["key"]: min(target(r), len(r["centres"]) + max_rounds) - len(r["centres"]) for r in rows}
        need = [r for r in rows if wanted[r["key"]] > 0]
        if not need:
            return
        limits = {r["key"]: wanted[r["key"]] + len(r["centres"]) for r in need}
        coords = [f"_x{j}" for j in range(dims)]
        pts = self.points.select(*g, *[F.try_element_at("x", F.lit(j + 1)).alias(c) for j, c in enumerate(coords)],
                                 order.alias("_ord"))
        schema = T.StructType(list(self._key_schema.fields) + [T.StructField(c, T.DoubleType()) for c in coords]
                              + [T.StructField("_ord", pts.schema["_ord"].dataType)])
        ship_by_value()
        shared = self.spark.sparkContext.broadcast(limits)
        place = F.row_number().over(Window.partitionBy(*g).orderBy("_ord", *coords))
        proposals = (pts.mapInPandas(lambda it: _first_distinct(it, g, dims, shared.value), schema)
                     .groupBy(*g, *coords).agg(F.min("_ord").alias("_ord"))
                     .withColumn("_place", place).where(F.col("_place") <= max(limits.values())).collect())
        shared.unpersist()
        by_key: dict = {}
        for p in proposals:
            by_key.setdefault(self._key(p), []).append(p)
        for r in need:
            held = {tuple(c) for c in r["centres"]}
            for p in sorted(by_key.get(r["key"], []), key=lambda p: p["_place"]):
                if wanted[r["key"]] <= 0:
                    break
                x = tuple(p[f"_x{j}"] for j in range(dims) if p[f"_x{j}"] is not None)
                if x not in held:
                    held.add(x)
                    r["centres"].append(list(x))
                    wanted[r["key"]] -= 1

    def _parallel_start(self, rows: list[dict], seed: int, steps: int) -> list[dict]:
        g = self.group
        self._grow(rows, uniform(seed, 0, F.col("_id")), lambda r: 1, 1)
        dims = self.dims
        xcols = [F.try_element_at("x", F.lit(j + 1)).alias(f"_x{j}") for j in range(dims)]
        key_fields = list(self._key_schema.fields)
        ship_by_value()
        for step in range(1, steps + 1):
            live = [r for r in rows if r["centres"]]
            if not live:
                break
            shared = self.spark.sparkContext.broadcast({r["key"]: np.array(r["centres"], dtype=float) for r in live})
            cost_schema = T.StructType(key_fields + [T.StructField("_total", T.DoubleType())])
            totals = {self._key(t): t["_total"] for t in
                      self.points.select(*g, *xcols)
                      .mapInPandas(lambda it: _cost_sums(it, g, dims, shared.value), cost_schema)
                      .groupBy(*g).agg(F.sum("_total").alias("_total")).collect()}
            ks = {r["key"]: r["k"] for r in live}
            pick_schema = T.StructType(key_fields + [T.StructField(f"_x{j}", T.DoubleType()) for j in range(dims)])
            picked = (self.points.select(*g, *xcols, uniform(seed, step, F.col("_id")).alias("_u"))
                      .mapInPandas(lambda it: _sampled(it, g, dims, shared.value, totals, ks), pick_schema)
                      .collect())
            shared.unpersist()
            by_key: dict = {}
            for p in picked:
                by_key.setdefault(self._key(p), []).append([p[f"_x{j}"] for j in range(dims)])
            for r in live:
                d = len(r["centres"][0])
                seen = {tuple(c) for c in r["centres"]}
                # in the order of their values, so that the layout of the input doesn't matter
                for x in sorted(p[:d] for p in by_key.get(r["key"], [])):
                    if tuple(x) not in seen:
                        seen.add(tuple(x))
                        r["centres"].append(list(x))
        self._grow(rows, uniform(seed, steps + 1, F.col("_id")), lambda r: r["k"], max(
            [r["k"] for r in rows], default=0))
        over = [r for r in rows if len(r["centres"]) > r["k"]]
        if over:
            weights = {}
            counted, shared = self._round_sums(over, "mean", 1.0)
            for w in counted.collect():
                weights.setdefault(self._key(w), {})[w["cluster"]] = w["_n"]
            shared.unpersist()
            for r in over:
                wm = weights.get(r["key"], {})
                w = np.array([float(wm.get(i, 0)) for i in range(len(r["centres"]))])
                if w.sum() <= 0:
                    w = np.ones(len(r["centres"]))
                rng = np.random.default_rng([seed, _key_seed(r["key"])])
                r["centres"] = _weighted_kmeans_pp(np.array(r["centres"], dtype=float), w, r["k"], rng).tolist()
        return rows

    def _lloyd(self, rows: list[dict], max_iter: int, tol: float | None, update: str,
                   scale: float) -> list[dict]:
        g = self.group
        for r in rows:
            r["done"], r["rounds"], r["counts"] = False, 0, [0] * len(r["centres"])
        for _ in range(max_iter):
            active = [r for r in rows if not r["done"] and r["centres"]]
            for r in rows:
                if not r["centres"]:
                    r["done"] = True
            if not active:
                break
            sums: dict = {}
            round_sums, shared = self._round_sums(active, update, scale)
            collected = round_sums.collect()
            shared.unpersist()
            for s_ in collected:
                sums.setdefault(self._key(s_), {})[s_["cluster"]] = s_
            for r in active:
                mine = sums.get(r["key"], {})
                new, counts, shift = [], [], 0.0
                for i, c in enumerate(r["centres"]):
                    s_ = mine.get(i)
                    if s_ is None:
                        new.append(c)
                        counts.append(0)
                        continue
                    n = s_["_n"]
                    if update == "fixed":
                        m = [float(s_[f"_s{j}"]) / n / scale for j in range(len(c))]
                    else:
                        m = [s_[f"_s{j}"] / n for j in range(len(c))]
                    shift = max(shift, sum((p - q) * (p - q) for p, q in zip(c, m)))
                    new.append(m)
                    counts.append(n)
                r["centres"], r["counts"], r["rounds"] = new, counts, r["rounds"] + 1
                if tol is not None and shift <= tol * tol:
                    r["done"] = True
        return rows

    # ---- start points

    def first_distinct(self, ks: DataFrame, order: str = "_id") -> DataFrame:
        """Start at the first ``k`` distinct points of each group by ascending ``order``."""
        def start(rows: list[dict]) -> list[dict]:
            self._grow(rows, F.col(order), lambda r: r["k"], max([r["k"] for r in rows], default=0))
            return rows

        return self._advance(ks, start)

    def kmeans_parallel(self, ks: DataFrame, seed: int = 1, steps: int = 2) -> DataFrame:
        """k-means|| start (Bahmani et al., 2012) per group.

        A random first point, then ``steps`` rounds that keep each point with
        probability ``min(1, 2 k d^2 / cost)``; the distinct candidates are
        weighted by how many points they attract and reduced to ``k`` with a
        weighted k-means++.
        Groups with fewer than ``k`` distinct candidates are topped up with
        further distinct points, so a group with at least ``k`` distinct points
        always gets ``k`` centres.
        """
        return self._advance(ks, lambda rows: self._parallel_start(rows, seed, steps))

    # ---- rounds

    def run(self, state: DataFrame, max_iter: int = 20, tol: float | None = 1e-4,
            update: str = "mean", scale: float = 1e6) -> DataFrame:
        """Run Lloyd rounds from ``state`` until every group is done or ``max_iter`` rounds.

        The returned state also holds ``counts``: the points of every centre in
        the group's last round.
        """
        return self._advance(state, lambda rows: self._lloyd(rows, max_iter, tol, update, scale))

    # ---- results

    def assign(self, state: DataFrame) -> DataFrame:
        """Every point with its nearest final centre: ``(group..., _id, cluster, dist2)`` plus ``x``."""
        g = self.group
        n = nearest_of("x", "centres", self.fixed)
        models = state.select(*g, "centres")
        models = F.broadcast(models) if self.slices == 1 else models
        return (self.points.join(models, g)
                .select(*g, "_id", "x", n["cluster"].alias("cluster"), n["dist2"].alias("dist2")))


def centres_table(state: DataFrame, group) -> DataFrame:
    """One row per group and centre: ``(group..., cluster, centre array<double>)``."""
    g = _group_cols(group)
    return state.select(*g, F.posexplode("centres").alias("cluster", "centre"))


# ---------------------------------------------------------------- one round on a task

def _first_distinct(batches, group, dims: int, limits: dict):
    """Per group, the first ``limit`` distinct points of each batch by ``_ord``."""
    cols = [f"_x{j}" for j in range(dims)]
    keys = list(limits)
    index = pd.MultiIndex.from_tuples(keys) if len(group) > 1 else pd.Index([k[0] for k in keys])
    lim = np.array([limits[k] for k in keys])
    for pdf in batches:
        if not len(pdf):
            continue
        rows = pd.MultiIndex.from_frame(pdf[list(group)]) if len(group) > 1 else pd.Index(pdf[group[0]])
        gi = index.get_indexer(rows)
        part = pdf[gi >= 0].assign(_gi=gi[gi >= 0]).sort_values("_ord", kind="stable")
        part = part.drop_duplicates(["_gi", *cols])
        part = part[part.groupby("_gi").cumcount().to_numpy() < lim[part["_gi"].to_numpy()]]
        yield part[[*group, *cols, "_ord"]]


class _Centres:
    """Centre sets of many groups, padded into one array for vectorised nearest-centre search."""

    def __init__(self, centres: dict, group, dims: int):
        self.keys = list(centres)
        self.kmax = max(len(c) for c in centres.values())
        self.table = np.full((len(self.keys), self.kmax, dims), np.inf)
        for i, key in enumerate(self.keys):
            c = centres[key]
            self.table[i, :len(c), :c.shape[1]] = c
        self.sizes = np.array([centres[k].shape[1] for k in self.keys])
        self.group, self.dims = list(group), dims
        self.index = (pd.MultiIndex.from_tuples(self.keys) if len(group) > 1
                      else pd.Index([k[0] for k in self.keys]))

    def nearest(self, pdf: pd.DataFrame):
        """``(rows kept, group index, points, squared distances to every centre)`` of a batch.

        Distances ``(x0 - c0)^2 + (x1 - c1)^2 + ...`` are added left to right;
        padded centres are infinitely far, and ``argmin`` keeps the first of
        equal distances, so ties go to the lower centre.
        """
        g = self.group
        rows = pd.MultiIndex.from_frame(pdf[g]) if len(g) > 1 else pd.Index(pdf[g[0]])
        gi = self.index.get_indexer(rows)
        keep = gi >= 0
        gi = gi[keep]
        x = pdf[[f"_x{j}" for j in range(self.dims)]].to_numpy(dtype=float)[keep]
        cs = self.table[gi]
        dist = np.zeros((len(gi), self.kmax))
        for j in range(self.dims):
            used = self.sizes[gi] > j
            term = (x[:, None, j] - cs[:, :, j]) * (x[:, None, j] - cs[:, :, j])
            dist = np.where(used[:, None], dist + term if j else term, dist)
        return keep, gi, x, dist


def _partial_sums(batches, group, dims: int, centres: dict, fixed: bool, scale: float):
    """Assign a task's points to their nearest centres; one row of sums per group and centre it saw."""
    cs = _Centres(centres, group, dims)
    held: dict[int, np.ndarray] = {}
    for pdf in batches:
        if not len(pdf):
            continue
        _, gi, x, dist = cs.nearest(pdf)
        cell, at = np.unique(gi * cs.kmax + dist.argmin(axis=1), return_inverse=True)
        vals = np.nan_to_num(np.floor(x * scale + 0.5) if fixed else x)
        count = np.bincount(at, minlength=len(cell))
        if fixed:  # whole numbers add up exactly, doubles only as long as they are small
            in_order = vals.astype(np.int64)[np.argsort(at, kind="stable")]
            sums = np.column_stack([count, np.add.reduceat(in_order, np.cumsum(count) - count)])
        else:
            sums = np.column_stack([count, *[np.bincount(at, weights=vals[:, j], minlength=len(cell)) for j in range(dims)]])
        for c, row in zip(cell.tolist(), sums):
            held[c] = held[c] + row if c in held else row
    out = []
    for c, row in held.items():
        d = int(cs.sizes[c // cs.kmax])
        out.append([*cs.keys[c // cs.kmax], c % cs.kmax, int(row[0]), *row[1:d + 1].tolist(), *[None] * (dims - d)])
    yield pd.DataFrame(out, columns=[*group, "cluster", "_n", *[f"_s{j}" for j in range(dims)]])


def _cost_sums(batches, group, dims: int, centres: dict):
    """Per group, the summed squared distance of a task's points to their nearest centre."""
    cs = _Centres(centres, group, dims)
    for pdf in batches:
        if not len(pdf):
            continue
        _, gi, _, dist = cs.nearest(pdf)
        total = np.bincount(gi, weights=dist.min(axis=1), minlength=len(cs.keys))
        seen = np.nonzero(np.bincount(gi, minlength=len(cs.keys)))[0]
        yield pd.DataFrame([[*cs.keys[i], float(total[i])] for i in seen], columns=[*group, "_total"])


def _sampled(batches, group, dims: int, centres: dict, totals: dict, ks: dict):
    """Points kept with probability ``min(1, 2 k d^2 / cost)`` (one k-means|| step), by their ``_u``."""
    cs = _Centres(centres, group, dims)
    tot = np.array([totals.get(k, 0.0) or 0.0 for k in cs.keys])
    kk = np.array([ks[k] for k in cs.keys], dtype=float)
    cols = [f"_x{j}" for j in range(dims)]
    for pdf in batches:
        if not len(pdf):
            continue
        keep, gi, x, dist = cs.nearest(pdf)
        cost = dist.min(axis=1)
        u = pdf["_u"].to_numpy(dtype=float)[keep]
        t = tot[gi]
        chosen = (t > 0) & (u < 2.0 * kk[gi] * cost / np.where(t > 0, t, 1.0))
        part = pdf[keep][chosen]
        yield part[[*group, *cols]]


# ---------------------------------------------------------------- candidate reduction

def _key_seed(key: tuple) -> int:
    return zlib.crc32("|".join(str(v) for v in key).encode())


def _weighted_kmeans_pp(cands: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator,
                        iters: int = 30) -> np.ndarray:
    """Pick ``k`` of the weighted candidates with k-means++, then refine with weighted Lloyd."""
    n = len(cands)
    chosen = [int(rng.choice(n, p=w / w.sum()))]
    d2 = ((cands - cands[chosen[0]]) ** 2).sum(axis=1)
    for _ in range(1, k):
        score = w * d2
        total = score.sum()
        if total <= 0:
            break
        nxt = int(rng.choice(n, p=score / total))
        chosen.append(nxt)
        d2 = np.minimum(d2, ((cands - cands[nxt]) ** 2).sum(axis=1))
    centres = cands[chosen].copy()
    last = None
    for _ in range(iters):
        dist = ((cands[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        lab = dist.argmin(axis=1)
        if last is not None and np.array_equal(lab, last):
            break
        last = lab
        total = np.bincount(lab, weights=w, minlength=len(centres))
        sums = np.column_stack([np.bincount(lab, weights=w * c, minlength=len(centres)) for c in cands.T])
        centres[total > 0] = sums[total > 0] / total[total > 0, None]
    return centres
