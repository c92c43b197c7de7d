"""DuckDB SQL that states the reproducible k-means queries independently.

The reproducible rule (fixed start, fixed rounds, integer sums) gives the same
centres in any engine, so these statements serve as tests of the Spark jobs in
``centrum.plans.repro``. Rounds are unrolled as materialised CTEs.
"""

from __future__ import annotations

ROUNDS = 5
SCALE = "1e6"


def _finite(cols) -> str:
    return " AND ".join(f"isfinite({c})" for c in cols)


def points_cte(features, with_label: bool = False, scaled_c: bool = False, group: str = "0") -> str:
    """CTE text ``pts(g, id, <features>)`` over the measurements view."""
    base = ["a", "b", "c"] if scaled_c else [f for f in features if f != "f"]
    label = " AND length(trim(label, ' \t\r\n')) > 0" if with_label else ""
    cols = ", ".join(f"any_value({c}) AS {c}" for c in base)
    f_col = (", any_value(CASE WHEN trim(label, ' \t\r\n') = 'Fatal' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS f"
             if with_label else "")
    src = (f"SELECT {group} AS g, reading_id AS id, {cols}{f_col} FROM measurements "
           f"WHERE {_finite(base)}{label} GROUP BY reading_id"
           + ("" if group == "0" else f", {group}"))
    if not scaled_c:
        return f"pts AS MATERIALIZED ({src})"
    return (f"raw AS MATERIALIZED ({src}), "
            "bounds AS MATERIALIZED (SELECT min(c) AS cmin, max(c) AS cmax FROM raw), "
            "pts AS MATERIALIZED (SELECT g, id, a, b, CASE WHEN cmax = cmin THEN 0.0 "
            "ELSE (c - cmin) / (cmax - cmin) * 2 - 1 END AS s FROM raw, bounds)")


def lloyd_ctes(features, k: str = "5", rounds: int = ROUNDS) -> str:
    """CTEs ``c0 .. c<rounds>`` of centres ``(g, cluster, <features>)`` over ``pts``."""
    fs = list(features)
    cols = ", ".join(fs)
    dist = " + ".join(f"(p.{f} - c.{f}) * (p.{f} - c.{f})" for f in fs)
    parts = [
        f"firsts AS MATERIALIZED (SELECT g, {cols}, min(id) AS mid FROM pts GROUP BY g, {cols})",
        f"c0 AS MATERIALIZED (SELECT g, (row_number() OVER (PARTITION BY g ORDER BY mid) - 1)::INTEGER AS cluster, "
        f"{cols} FROM firsts QUALIFY row_number() OVER (PARTITION BY g ORDER BY mid) <= {k})",
    ]
    for r in range(1, rounds + 1):
        sums = ", ".join(f"sum(floor({f} * {SCALE} + 0.5)::HUGEINT)::DOUBLE / count(*) / {SCALE} AS {f}" for f in fs)
        keep = ", ".join(f"coalesce(u.{f}, c.{f}) AS {f}" for f in fs)
        parts += [
            f"a{r} AS MATERIALIZED (SELECT p.g, p.id, "
            + ", ".join(f"any_value(p.{f}) AS {f}" for f in fs)
            + f", arg_min(c.cluster, ({dist}, c.cluster)) AS cluster "
            f"FROM pts p JOIN c{r - 1} c ON p.g = c.g GROUP BY p.g, p.id)",
            f"u{r} AS MATERIALIZED (SELECT g, cluster, {sums} FROM a{r} GROUP BY g, cluster)",
            f"c{r} AS MATERIALIZED (SELECT c.g, c.cluster, {keep} FROM c{r - 1} c "
            f"LEFT JOIN u{r} u ON c.g = u.g AND c.cluster = u.cluster)",
        ]
    return ", ".join(parts)


def final_assign_cte(features, rounds: int = ROUNDS) -> str:
    """CTE ``fin(g, id, cluster, dist2)``: each point's nearest final centre."""
    fs = list(features)
    dist = " + ".join(f"(p.{f} - c.{f}) * (p.{f} - c.{f})" for f in fs)
    return (f"fin AS MATERIALIZED (SELECT p.g, p.id, arg_min(c.cluster, ({dist}, c.cluster)) AS cluster, "
            f"min({dist}) AS dist2 FROM pts p JOIN c{rounds} c ON p.g = c.g GROUP BY p.g, p.id)")


def _with(*ctes) -> str:
    return "WITH " + ", ".join(ctes) + " "


# Reproducible k=5 centres of (a, b).
PLAIN_CENTRES_REPRO_SQL = (_with(points_cte(["a", "b"]), lloyd_ctes(["a", "b"]))
                           + "SELECT cluster, a, b FROM c5")

# Reproducible k=5 centres of (a, b, scaled c), c restored to original units.
SCALED_CENTRES_REPRO_SQL = (_with(points_cte(["a", "b", "s"], scaled_c=True), lloyd_ctes(["a", "b", "s"]))
                            + "SELECT cluster, a, b, (s + 1) / 2 * (cmax - cmin) + cmin AS c FROM c5, bounds")

# Reproducible hotspot centres of (a, b, Fatal indicator) with share above 0.43.
HOTSPOTS_REPRO_SQL = (_with(points_cte(["a", "b", "f"], with_label=True), lloyd_ctes(["a", "b", "f"]))
                      + "SELECT cluster, a, b, f AS share FROM c5 WHERE f > 0.43")

# Reproducible elbow curve: cost of the fixed-start fit for every k in 2..10.
ELBOW_CURVE_REPRO_SQL = (
    _with(points_cte(["a", "b", "f"], with_label=True).replace("pts AS", "base AS", 1),
          "pts AS MATERIALIZED (SELECT k AS g, id, a, b, f FROM base, range(2, 11) t(k))",
          lloyd_ctes(["a", "b", "f"], k="g"), final_assign_cte(["a", "b", "f"]))
    + "SELECT g::INTEGER AS k, sum(dist2) AS cost FROM fin GROUP BY g")

# Reproducible k=5 centres of (a, b) for every source separately.
REPRO_CENTRES_BY_SOURCE_SQL = (_with(points_cte(["a", "b"], group="source_id"), lloyd_ctes(["a", "b"]))
                               + "SELECT g AS source_id, cluster, a, b FROM c5")

# Every usable point with its nearest centre of the reproducible (a, b) fit.
ASSIGN_CLUSTERS_SQL = (_with(points_cte(["a", "b"]), lloyd_ctes(["a", "b"]), final_assign_cte(["a", "b"]))
                       + "SELECT id AS reading_id, cluster, dist2 FROM fin")

# Size, cost and cost share of each centre of the reproducible (a, b) fit.
CLUSTER_SIZES_REPRO_SQL = (
    _with(points_cte(["a", "b"]), lloyd_ctes(["a", "b"]), final_assign_cte(["a", "b"]),
          "per AS (SELECT c.cluster, count(f.id) AS points, coalesce(sum(f.dist2), 0.0) AS cost "
          "FROM c5 c LEFT JOIN fin f ON f.cluster = c.cluster GROUP BY c.cluster)")
    + "SELECT cluster, points, cost, CASE WHEN sum(cost) OVER () = 0 THEN NULL "
      "ELSE cost / sum(cost) OVER () END AS share FROM per")

# Readings that fall in a reproducible hotspot cluster (share above 0.43).
HOTSPOT_READINGS_SQL = (
    _with(points_cte(["a", "b", "f"], with_label=True), lloyd_ctes(["a", "b", "f"]),
          final_assign_cte(["a", "b", "f"]),
          "lab AS (SELECT reading_id, any_value(source_id) AS source_id, "
          "any_value(trim(label, ' \t\r\n')) AS label FROM measurements GROUP BY reading_id)")
    + "SELECT fin.id AS reading_id, lab.source_id, fin.cluster, c5.f AS share, lab.label "
      "FROM fin JOIN c5 ON fin.g = c5.g AND fin.cluster = c5.cluster "
      "JOIN lab ON lab.reading_id = fin.id WHERE c5.f > 0.43")
