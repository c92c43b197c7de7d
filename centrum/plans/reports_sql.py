"""DuckDB statements of the report, cleaning and correction jobs, as independent checks.

Each constant computes, over the tables registered as views under their own
names, exactly what the job of the same name in ``centrum.plans.reports`` or
``centrum.plans.corrections`` returns.
"""

from __future__ import annotations

# Characters trimmed from labels: space, tab, carriage return, newline.
WS = "' ' || chr(9) || chr(13) || chr(10)"
TRIM_LABEL = f"trim(label, {WS})"
KNOWN = f"{TRIM_LABEL} IN ('Fatal', 'Ok')"
UTC_DAY = "CAST(timezone('UTC', ts) AS DATE)"

# One row per reading_id (copies are identical).
READINGS = "(SELECT DISTINCT ON (reading_id) * FROM measurements)"

# The feed with re-delivered copies removed.
DEDUPE_MEASUREMENTS_SQL = f"SELECT * FROM {READINGS}"

# Clean labelled points: finite a, b, c and a known label, label trimmed.
CLEAN_POINTS_SQL = (f"SELECT reading_id, source_id, ts, a, b, c, {TRIM_LABEL} AS label FROM {READINGS} "
                    f"WHERE isfinite(a) AND isfinite(b) AND isfinite(c) AND {KNOWN}")

# Failing readings with the first rule they break.
QUARANTINE_MEASUREMENTS_SQL = f"""
SELECT reading_id, reason FROM (
  SELECT m.reading_id, CASE
    WHEN a IS NULL OR b IS NULL OR c IS NULL THEN 'missing_feature'
    WHEN isnan(a) OR isnan(b) OR isnan(c) THEN 'nan_feature'
    WHEN isinf(a) OR isinf(b) OR isinf(c) THEN 'infinite_feature'
    WHEN label IS NULL OR {TRIM_LABEL} NOT IN ('Fatal', 'Ok') THEN 'bad_label'
    WHEN s.source_id IS NULL THEN 'unknown_source' END AS reason
  FROM {READINGS} m LEFT JOIN (SELECT DISTINCT source_id FROM sources) s ON m.source_id = s.source_id)
WHERE reason IS NOT NULL"""


def _stats(col: str) -> str:
    v = f"CASE WHEN isfinite({col}) THEN {col} END"
    return (f"SELECT '{col}' AS column, count({v}) AS count, min({v}) AS min, max({v}) AS max, "
            f"avg({v}) AS mean, stddev_samp({v}) AS stddev FROM {READINGS}")


# Count, min, max, mean and sample stddev of each feature's own finite values.
COLUMN_STATS_SQL = " UNION ALL ".join(_stats(c) for c in ("a", "b", "c"))

_USABLE3 = f"(SELECT * FROM {READINGS} WHERE isfinite(a) AND isfinite(b) AND isfinite(c))"

# Typed describe of the rows with finite a, b and c.
DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS summary, {fn.format('a')} AS a, {fn.format('b')} AS b, {fn.format('c')} AS c FROM {_USABLE3}"
    for name, fn in (("count", "count({})::DOUBLE"), ("mean", "avg({})"), ("stddev", "stddev_samp({})"),
                     ("min", "min({})"), ("max", "max({})")))

# The ten usable (a, b) points with the lowest reading_id.
PREVIEW_ROWS_SQL = (f"SELECT reading_id, a, b FROM {READINGS} WHERE isfinite(a) AND isfinite(b) "
                    "ORDER BY reading_id LIMIT 10")

# Label values numbered by descending count, ties by label text.
LABEL_INDEX_SQL = f"""
SELECT label, count, (row_number() OVER (ORDER BY count DESC, label) - 1)::DOUBLE AS idx FROM (
  SELECT {TRIM_LABEL} AS label, count(*) AS count FROM {READINGS}
  WHERE length({TRIM_LABEL}) > 0 GROUP BY 1)"""

# c of every usable point mapped onto [-1, 1].
MINMAX_SCALE_C_SQL = f"""
SELECT reading_id, c, CASE WHEN hi = lo THEN 0.0 ELSE (c - lo) / (hi - lo) * 2 - 1 END AS c_scaled
FROM {_USABLE3}, (SELECT min(c) AS lo, max(c) AS hi FROM {_USABLE3})"""

# Per source and UTC day: labelled readings, Fatal readings and their share.
DAILY_FATAL_SHARE_SQL = f"""
SELECT source_id, {UTC_DAY} AS day, count(*) AS labelled, count(*) FILTER ({TRIM_LABEL} = 'Fatal') AS fatal,
       count(*) FILTER ({TRIM_LABEL} = 'Fatal') / count(*) AS share
FROM {READINGS} WHERE {KNOWN} GROUP BY 1, 2"""

# Fatal share by kind and site with per-kind subtotals and a grand total.
FATAL_SHARE_BY_KIND_SITE_SQL = f"""
WITH r AS (SELECT s.kind, s.site, {TRIM_LABEL} = 'Fatal' AS fatal
           FROM {READINGS} m JOIN sources s ON m.source_id = s.source_id WHERE {KNOWN})
SELECT 'site' AS level, kind, site, count(*) AS labelled, count(*) FILTER (fatal) AS fatal,
       count(*) FILTER (fatal) / count(*) AS share FROM r GROUP BY kind, site
UNION ALL SELECT 'kind', kind, NULL, count(*), count(*) FILTER (fatal), count(*) FILTER (fatal) / count(*)
FROM r GROUP BY kind
UNION ALL SELECT 'all', NULL, NULL, count(*), count(*) FILTER (fatal), count(*) FILTER (fatal) / count(*) FROM r"""

# Per source: readings from unknown sources, before installation, at or after retirement.
OUT_OF_SERVICE_READINGS_SQL = f"""
SELECT source_id, unknown, before, after FROM (
  SELECT m.source_id,
    count(*) FILTER (s.source_id IS NULL) AS unknown,
    count(*) FILTER (s.source_id IS NOT NULL AND m.ts < s.installed_at) AS before,
    count(*) FILTER (s.source_id IS NOT NULL AND m.ts >= s.installed_at AND s.retired_at IS NOT NULL
                     AND m.ts >= s.retired_at) AS after
  FROM {READINGS} m LEFT JOIN sources s ON m.source_id = s.source_id GROUP BY m.source_id)
WHERE unknown + before + after > 0"""

# Per UTC day: readings, those ingested over a day late, and the largest delay in seconds.
LATE_ARRIVALS_DAILY_SQL = f"""
SELECT {UTC_DAY} AS day, count(*) AS readings,
       count(*) FILTER (epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS late,
       max(trunc((epoch_us(ingested_at) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_s
FROM {READINGS} GROUP BY 1"""

# Per source: rows, distinct readings, extra copies and readings delivered twice or more.
DELIVERY_DUPLICATES_SQL = """
SELECT source_id, sum(n)::BIGINT AS rows, count(*) AS readings, (sum(n) - count(*))::BIGINT AS extra,
       count(*) FILTER (n > 1) AS repeated
FROM (SELECT source_id, reading_id, count(*) AS n FROM measurements GROUP BY 1, 2) GROUP BY 1"""

# Every registered source with readings, clean points, Fatal share and mean features.
SOURCE_PROFILE_SQL = f"""
WITH r AS (SELECT source_id, a, b, c, label,
                  isfinite(a) AND isfinite(b) AND isfinite(c) AND {KNOWN} AS ok FROM {READINGS}),
per AS (SELECT source_id, count(*) AS readings, count(*) FILTER (ok) AS points,
               count(*) FILTER (ok AND {TRIM_LABEL} = 'Fatal') AS fatal,
               avg(a) FILTER (ok) AS mean_a, avg(b) FILTER (ok) AS mean_b, avg(c) FILTER (ok) AS mean_c
        FROM r GROUP BY 1)
SELECT s.source_id, s.code, s.site, s.kind, coalesce(p.readings, 0) AS readings, coalesce(p.points, 0) AS points,
       CASE WHEN p.points > 0 THEN p.fatal / p.points END AS fatal_share, p.mean_a, p.mean_b, p.mean_c
FROM sources s LEFT JOIN per p ON s.source_id = p.source_id"""

_CANON = f"CASE lower({TRIM_LABEL}) WHEN 'fatal' THEN 'Fatal' WHEN 'ok' THEN 'Ok' END"
_LATEST = f"""
SELECT reading_id, arg_max(label, (corrected_at, correction_id)) AS corrected FROM (
  SELECT reading_id, correction_id, corrected_at, {_CANON} AS label FROM label_corrections)
WHERE label IS NOT NULL GROUP BY reading_id"""
_CURRENT = f"""
SELECT m.reading_id, m.source_id, CASE WHEN length({TRIM_LABEL}) > 0 THEN {TRIM_LABEL} END AS original,
       coalesce(l.corrected, CASE WHEN length({TRIM_LABEL}) > 0 THEN {TRIM_LABEL} END) AS label,
       CASE WHEN l.corrected IS NOT NULL THEN 'correction' ELSE 'original' END AS origin
FROM {READINGS} m LEFT JOIN ({_LATEST}) l ON m.reading_id = l.reading_id"""

# Every reading's current label: latest valid correction, else the trimmed original.
APPLY_LABEL_CORRECTIONS_SQL = f"SELECT reading_id, label, origin FROM ({_CURRENT})"

# Readings whose valid corrections at their latest instant disagree.
CONFLICTING_CORRECTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT reading_id, correction_id, corrected_at, {_CANON} AS label
           FROM label_corrections WHERE {_CANON} IS NOT NULL),
l AS (SELECT reading_id, max(corrected_at) AS corrected_at FROM v GROUP BY 1)
SELECT v.reading_id, v.corrected_at, count(DISTINCT v.label) AS labels, count(DISTINCT v.correction_id) AS corrections
FROM v JOIN l ON v.reading_id = l.reading_id AND v.corrected_at = l.corrected_at
GROUP BY 1, 2 HAVING count(DISTINCT v.label) > 1"""

# Per source: readings, labels changed by corrections, Fatal share before and after.
CORRECTION_IMPACT_SQL = f"""
SELECT source_id, count(*) AS readings, count(*) FILTER (label IS DISTINCT FROM original) AS changed,
       CASE WHEN count(*) FILTER (original IN ('Fatal', 'Ok')) > 0 THEN
         count(*) FILTER (original = 'Fatal') / count(*) FILTER (original IN ('Fatal', 'Ok')) END AS share_before,
       CASE WHEN count(*) FILTER (label IN ('Fatal', 'Ok')) > 0 THEN
         count(*) FILTER (label = 'Fatal') / count(*) FILTER (label IN ('Fatal', 'Ok')) END AS share_after
FROM ({_CURRENT}) GROUP BY 1"""
