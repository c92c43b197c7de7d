"""DuckDB statements of the landed-file jobs in ``centrum.plans.files``, as independent checks."""

from __future__ import annotations

from centrum.plans.reports_sql import WS

_DECIMAL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DOUBLE = "'^[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'"


def _strip_cr(col: str) -> str:
    return f"regexp_replace({col}, chr(13) || '$', '')"


def _fields(col: str) -> str:
    return f"list_transform(string_split({col}, ','), lambda f: trim(f, {WS}))"


_CLASSIFIED = f"""
WITH h AS (SELECT l.file_id, f.dims, {_fields(_strip_cr('l.line'))} AS names,
                  replace({_strip_cr('l.line')}, ' ', '') AS header_norm
           FROM point_lines l JOIN point_files f ON f.file_id = l.file_id WHERE l.line_no = 1),
t AS (SELECT l.file_id, l.line_no, h.dims, h.names, h.header_norm, {_strip_cr('l.line')} AS text
      FROM point_lines l JOIN h ON h.file_id = l.file_id),
v AS (SELECT *, {_fields('text')} AS fields FROM t),
p AS (SELECT *,
        CASE WHEN list_position(names, 'a') > 0 THEN fields[list_position(names, 'a')] END AS fa,
        CASE WHEN list_position(names, 'b') > 0 THEN fields[list_position(names, 'b')] END AS fb,
        CASE WHEN list_position(names, 'c') > 0 THEN fields[list_position(names, 'c')] END AS fc,
        CASE WHEN list_position(names, 'LABEL') > 0 THEN fields[list_position(names, 'LABEL')] END AS fl
      FROM v),
q AS (SELECT *,
        len(fields) = len(names) AS count_ok,
        coalesce(regexp_full_match(fa, {_DECIMAL}) AND isfinite(TRY_CAST(fa AS DOUBLE)), false)
        AND coalesce(regexp_full_match(fb, {_DECIMAL}) AND isfinite(TRY_CAST(fb AS DOUBLE)), false)
        AND (dims <> 3 OR coalesce(regexp_full_match(fc, {_DECIMAL}) AND isfinite(TRY_CAST(fc AS DOUBLE)), false))
          AS numbers_ok,
        coalesce(length(fl) > 0, false) AS label_ok
      FROM p)
SELECT file_id, line_no, dims, text,
  CASE WHEN line_no = 1 THEN 'header'
       WHEN length(trim(text, {WS})) = 0 OR starts_with(text, '#') OR replace(text, ' ', '') = header_norm
         THEN 'skipped'
       WHEN count_ok AND numbers_ok AND label_ok THEN 'accepted' ELSE 'rejected' END AS class,
  TRY_CAST(fa AS DOUBLE) AS a, TRY_CAST(fb AS DOUBLE) AS b,
  CASE WHEN dims = 3 THEN TRY_CAST(fc AS DOUBLE) END AS c, fl AS label
FROM q"""

# Accepted data lines of every landed file as typed points.
INGEST_POINT_FILES_SQL = (f"SELECT file_id, line_no::INTEGER AS line_no, a, b, c, label FROM ({_CLASSIFIED}) "
                          "WHERE class = 'accepted'")

# Per landed file: all lines, accepted, skipped and rejected lines, and whether the header is right.
FILE_INGEST_REPORT_SQL = f"""
WITH c AS ({_CLASSIFIED}),
per AS (SELECT file_id, count(*) FILTER (class = 'accepted') AS accepted,
               count(*) FILTER (class = 'skipped') AS skipped, count(*) FILTER (class = 'rejected') AS rejected,
               max(CASE WHEN class = 'header' THEN replace(text, ' ', '') END) AS h FROM c GROUP BY 1),
n AS (SELECT file_id, count(*) AS lines FROM point_lines GROUP BY 1)
SELECT f.file_id, f.dims, coalesce(n.lines, 0) AS lines, coalesce(per.accepted, 0) AS accepted,
       coalesce(per.skipped, 0) AS skipped, coalesce(per.rejected, 0) AS rejected,
       CASE WHEN n.lines IS NULL THEN NULL
            ELSE coalesce(per.h = CASE WHEN f.dims = 2 THEN 'a,b,LABEL' ELSE 'a,b,c,LABEL' END, false) END AS header_ok
FROM point_files f LEFT JOIN per ON per.file_id = f.file_id LEFT JOIN n ON n.file_id = f.file_id"""

# Files whose content equals that of an earlier file, with the earliest such file.
RESENT_FILES_SQL = """
WITH content AS (SELECT file_id, count(*) AS n, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
                 FROM point_lines GROUP BY 1),
f AS (SELECT c.file_id, c.n, c.body, p.landed_at FROM content c JOIN point_files p ON p.file_id = c.file_id)
SELECT file_id, original_id FROM (
  SELECT file_id, first_value(file_id) OVER (PARTITION BY n, body ORDER BY landed_at, file_id) AS original_id FROM f)
WHERE file_id <> original_id"""

# Column types of each landed file inferred from its header and values.
INFER_CSV_SCHEMA_SQL = f"""
WITH head AS (SELECT file_id, unnest(range(1, len({_fields(_strip_cr('line'))}) + 1)) AS pos,
                     unnest({_fields(_strip_cr('line'))}) AS name FROM point_lines WHERE line_no = 1),
data AS (SELECT file_id, {_fields(_strip_cr('line'))} AS fields FROM point_lines
         WHERE line_no > 1 AND length(trim({_strip_cr('line')}, {WS})) > 0 AND NOT starts_with({_strip_cr('line')}, '#')),
vals AS (SELECT file_id, unnest(range(1, len(fields) + 1)) AS pos, unnest(fields) AS v FROM data),
agg AS (SELECT file_id, pos, count(*) AS n, count(*) FILTER (NOT regexp_full_match(v, {_DOUBLE})) AS bad
        FROM vals WHERE length(v) > 0 GROUP BY 1, 2)
SELECT h.file_id, h.pos::INTEGER AS pos, h.name,
       CASE WHEN a.n > 0 AND a.bad = 0 THEN 'DOUBLE' ELSE 'STRING' END AS type
FROM head h LEFT JOIN agg a ON a.file_id = h.file_id AND a.pos = h.pos"""

# Accepted rows per file and label, with the label's share of the file.
LABEL_COUNTS_BY_FILE_SQL = f"""
SELECT file_id, label, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM ({INGEST_POINT_FILES_SQL}) GROUP BY 1, 2"""

# Count, min, max, mean and stddev of a, b (and c for three-column files) per file width.
CSV_POINTS_PROFILE_SQL = f"""
WITH p AS (SELECT i.*, f.dims FROM ({INGEST_POINT_FILES_SQL}) i JOIN point_files f ON f.file_id = i.file_id)
""" + " UNION ALL ".join(
    f"SELECT dims, '{c}' AS column, count({c}) AS count, min({c}) AS min, max({c}) AS max, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev FROM p WHERE {cond} GROUP BY dims"
    for c, cond in (("a", "true"), ("b", "true"), ("c", "dims = 3")))
