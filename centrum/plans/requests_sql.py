"""DuckDB statements of the request checks in ``centrum.plans.requests``, as independent checks."""

from __future__ import annotations

from centrum.plans.reports_sql import READINGS, TRIM_LABEL

_NAMES_OK = "list_bool_and(list_transform(features, lambda f: coalesce(f IN ('a', 'b', 'c', 'label'), false)))"

# Every request with whether it is valid and the first problem found.
VALIDATE_FIT_REQUESTS_SQL = f"""
SELECT request_id, problem IS NULL AS valid, problem FROM (
  SELECT r.request_id, CASE
    WHEN r.source_id IS NOT NULL AND s.source_id IS NULL THEN 'unknown_source'
    WHEN len(r.features) = 0 OR len(list_distinct(r.features)) <> len(r.features)
         OR list_contains(r.features, NULL) OR NOT {_NAMES_OK} THEN 'bad_features'
    WHEN r.task IN ('centres', 'scaled_centres', 'hotspots') AND (r.k IS NULL OR r.k < 2) THEN 'k_below_2'
    WHEN r.task = 'elbow' AND (r.k_low IS NULL OR r.k_high IS NULL OR r.k_low < 2) THEN 'k_below_2'
    WHEN r.task = 'scaled_centres' AND NOT list_contains(r.features, 'c') THEN 'no_c'
    WHEN r.task = 'hotspots' AND (r.threshold IS NULL OR r.positive_label IS NULL
         OR length(trim(r.positive_label, ' ' || chr(9) || chr(13) || chr(10))) = 0) THEN 'no_label'
  END AS problem
  FROM fit_requests r LEFT JOIN (SELECT DISTINCT source_id FROM sources) s ON r.source_id = s.source_id)"""

_USABLE = ("coalesce((NOT list_contains(q.features, 'a') OR isfinite(m.a))"
           " AND (NOT list_contains(q.features, 'b') OR isfinite(m.b))"
           " AND (NOT list_contains(q.features, 'c') OR isfinite(m.c))"
           f" AND (NOT list_contains(q.features, 'label') OR length({TRIM_LABEL.replace('label', 'm.label', 1)}) > 0),"
           " false)")

# Usable points and Fatal points each request would see.
REQUEST_INPUTS_SUMMARY_SQL = f"""
SELECT q.request_id,
       CASE WHEN any_value({_NAMES_OK.replace('features', 'q.features', 1)}) THEN count(m.reading_id) FILTER ({_USABLE}) END
         AS points,
       count(m.reading_id) FILTER ({_USABLE} AND {TRIM_LABEL.replace('label', 'm.label', 1)} = 'Fatal') AS fatal
FROM fit_requests q LEFT JOIN {READINGS} m ON q.source_id IS NULL OR q.source_id = m.source_id
GROUP BY q.request_id"""
