"""DuckDB statements of the saved-model jobs in ``centrum.plans.models``, as independent checks."""

from __future__ import annotations

from centrum.plans.reports_sql import KNOWN, READINGS, TRIM_LABEL, UTC_DAY

_CENTRES = "(SELECT DISTINCT ON (model_id, cluster) * FROM model_centres)"
_MODELS = f"""
SELECT model_id, any_value(source_id) AS source_id, max(trained_at) AS trained_at, any_value(k) AS k,
       count(*) AS centres, CASE WHEN bool_or(c IS NOT NULL) THEN 3 ELSE 2 END AS dims
FROM {_CENTRES} GROUP BY model_id"""
_CURRENT = f"""
SELECT * FROM ({_MODELS})
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY trained_at DESC, model_id DESC) = 1"""

# Each source's current model with its k, number of centres and dimensionality.
LATEST_MODELS_SQL = f"SELECT source_id, model_id, trained_at, k, centres, dims FROM ({_CURRENT})"

_DIST = ("(r.a - mc.a) * (r.a - mc.a) + (r.b - mc.b) * (r.b - mc.b)"
         " + CASE WHEN cm.dims = 3 THEN (r.c - mc.c) * (r.c - mc.c) ELSE 0 END")
_SCORED = f"""
SELECT r.reading_id, r.source_id, cm.model_id,
       arg_min(mc.cluster, ({_DIST}, mc.cluster)) AS cluster, min({_DIST}) AS dist2
FROM {READINGS} r JOIN ({_CURRENT}) cm ON r.source_id = cm.source_id
JOIN {_CENTRES} mc ON mc.model_id = cm.model_id
WHERE isfinite(r.a) AND isfinite(r.b) AND (cm.dims = 2 OR isfinite(r.c))
GROUP BY r.reading_id, r.source_id, cm.model_id"""

# Every usable reading with the nearest centre of its source's current model.
SCORE_READINGS_SQL = f"SELECT reading_id, source_id, model_id, cluster::INTEGER AS cluster, dist2 FROM ({_SCORED})"

_SCORED_FULL = f"""
SELECT s.*, r.a, r.b, r.c, r.label, r.ts FROM ({_SCORED}) s JOIN {READINGS} r ON s.reading_id = r.reading_id"""

# Size, labelled count, Fatal share and mean features of each current centre's readings.
CLUSTER_PROFILE_SQL = f"""
WITH per AS (SELECT model_id, cluster, count(*) AS points, count(*) FILTER ({KNOWN}) AS labelled,
                    count(*) FILTER ({TRIM_LABEL} = 'Fatal') AS fatal, avg(a) AS mean_a, avg(b) AS mean_b,
                    avg(c) AS mean_c FROM ({_SCORED_FULL}) GROUP BY 1, 2)
SELECT mc.model_id, mc.cluster, coalesce(p.points, 0) AS points, p.labelled,
       CASE WHEN p.labelled > 0 THEN p.fatal / p.labelled END AS fatal_share, p.mean_a, p.mean_b,
       CASE WHEN cm.dims = 3 THEN p.mean_c END AS mean_c
FROM ({_CURRENT}) cm JOIN {_CENTRES} mc ON mc.model_id = cm.model_id
LEFT JOIN per p ON p.model_id = mc.model_id AND p.cluster = mc.cluster"""

# Distance of each current centre from the mean of its readings, absolute and relative.
CENTRE_DRIFT_SQL = f"""
WITH per AS (SELECT model_id, cluster, count(*) AS points, avg(a) AS ma, avg(b) AS mb, avg(c) AS mcc,
                    sum(dist2) AS d2 FROM ({_SCORED_FULL}) GROUP BY 1, 2),
j AS (SELECT mc.model_id, mc.cluster, coalesce(p.points, 0) AS points,
             sqrt((mc.a - p.ma) * (mc.a - p.ma) + (mc.b - p.mb) * (mc.b - p.mb)
                  + CASE WHEN cm.dims = 3 THEN (mc.c - p.mcc) * (mc.c - p.mcc) ELSE 0 END) AS shift,
             sqrt(p.d2 / p.points) AS rms
      FROM ({_CURRENT}) cm JOIN {_CENTRES} mc ON mc.model_id = cm.model_id
      LEFT JOIN per p ON p.model_id = mc.model_id AND p.cluster = mc.cluster)
SELECT model_id, cluster, points, shift, CASE WHEN rms > 0 THEN shift / rms END AS rel_shift FROM j"""

# The 100 readings farthest from their nearest current centre.
FARTHEST_READINGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY dist2 DESC, reading_id))::INTEGER AS rank, reading_id, source_id, model_id,
       cluster::INTEGER AS cluster, dist2
FROM ({_SCORED}) ORDER BY dist2 DESC, reading_id LIMIT 100"""

# Per current model, UTC day and centre: scored readings and their share of the day.
DAILY_CLUSTER_MIX_SQL = f"""
SELECT model_id, day, cluster::INTEGER AS cluster, readings,
       readings / sum(readings) OVER (PARTITION BY model_id, day) AS share
FROM (SELECT model_id, {UTC_DAY} AS day, cluster, count(*) AS readings FROM ({_SCORED_FULL}) GROUP BY 1, 2, 3)"""

_ALL_DIST = ("(r.a - mc.a) * (r.a - mc.a) + (r.b - mc.b) * (r.b - mc.b)"
             " + CASE WHEN m.dims = 3 THEN (r.c - mc.c) * (r.c - mc.c) ELSE 0 END")

# Every saved model evaluated on its source's readings: points and summed squared distance.
CLUSTERING_COST_SQL = f"""
WITH best AS (
  SELECT m.model_id, r.reading_id, min({_ALL_DIST}) AS d2
  FROM ({_MODELS}) m JOIN {READINGS} r ON r.source_id = m.source_id
  JOIN {_CENTRES} mc ON mc.model_id = m.model_id
  WHERE isfinite(r.a) AND isfinite(r.b) AND (m.dims = 2 OR isfinite(r.c))
  GROUP BY 1, 2)
SELECT m.model_id, m.source_id, count(b.reading_id) AS points, coalesce(sum(b.d2), 0.0) AS cost
FROM ({_MODELS}) m LEFT JOIN best b ON b.model_id = m.model_id GROUP BY 1, 2"""

# Euclidean distance between every two centres of each saved model.
CENTRE_SEPARATION_SQL = f"""
SELECT x.model_id, x.cluster AS cluster_x, y.cluster AS cluster_y,
       sqrt((x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b)
            + CASE WHEN m.dims = 3 THEN (x.c - y.c) * (x.c - y.c) ELSE 0 END) AS dist
FROM {_CENTRES} x JOIN {_CENTRES} y ON x.model_id = y.model_id AND x.cluster < y.cluster
JOIN ({_MODELS}) m ON m.model_id = x.model_id"""
