"""Reference SQL (DuckDB dialect) for the CSV export-line jobs."""

from txnscore.functions.columns import LABEL, CARD_COLUMNS

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SORTED = "[" + ", ".join(f"'{n}'" for n in sorted(CARD_COLUMNS)) + "]"
_STANDARD = "[" + ", ".join(f"'{n}'" for n in CARD_COLUMNS) + "]"

# Lines with cleaned text and fields, each joined to its file's line-1 header.
CLASSIFIED = rf"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''),
                        '^\s+|\s+$', '', 'g') AS c
  FROM feed_lines
), f AS (
  SELECT *, c = '' AS blank,
         list_transform(string_split(c, ','),
                        lambda x: regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS fields
  FROM l
), h AS (
  SELECT file_name,
         (NOT blank AND len(fields) = 31 AND list_sort(fields) = {_SORTED}) AS has_header,
         fields AS hf, starts_with(line, chr(65279)) AS has_bom
  FROM f WHERE line_no = 1
), j AS (
  SELECT f.*, coalesce(h.has_header, false) AS has_header,
         CASE WHEN h.has_header THEN h.hf END AS header_fields,
         coalesce(h.has_header AND h.hf = {_STANDARD}, false) AS standard_order,
         coalesce(h.has_bom, false) AS has_bom
  FROM f LEFT JOIN h USING (file_name)
), k AS (
  SELECT *, fields[list_position(header_fields, '{LABEL}')] AS cls,
         CASE WHEN NOT has_header THEN 'no_header'
              WHEN fields = header_fields THEN 'repeated_header'
              WHEN len(fields) <> 31 THEN 'field_count'
              WHEN len(list_filter(fields, lambda v: v <> '' AND NOT regexp_matches(v, '{_NUMBER}'))) > 0 THEN 'bad_value'
              WHEN fields[list_position(header_fields, '{LABEL}')] <> ''
                   AND coalesce(TRY_CAST(fields[list_position(header_fields, '{LABEL}')] AS DOUBLE) NOT IN (0, 1), true)
                THEN 'bad_class' END AS reason
  FROM j
), classified AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN has_header AND line_no = 1 THEN 'header'
                 WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS outcome
  FROM k
)
"""


def _typed(n: str) -> str:
    v = f"fields[list_position(header_fields, '{n}')]"
    val = f"CASE WHEN {v} = '' THEN NULL ELSE TRY_CAST({v} AS DOUBLE) END"
    return f'CAST({val} AS INTEGER) AS "{n}"' if n == LABEL else f'{val} AS "{n}"'


CSV_INGEST_DECLARED = CLASSIFIED + f"""
SELECT file_name, line_no, {", ".join(_typed(n) for n in CARD_COLUMNS)}
FROM classified WHERE outcome = 'accepted'
"""

CSV_FEED_QUARANTINE = CLASSIFIED + """
SELECT file_name, line_no, reason, line FROM classified WHERE outcome = 'rejected'
"""

FEED_FILE_INVENTORY = CLASSIFIED + """
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE outcome = 'blank') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS n_accepted,
       CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS n_rejected,
       bool_or(has_header) AS has_header, bool_or(standard_order) AS standard_order, bool_or(has_bom) AS has_bom
FROM classified GROUP BY file_name
"""

CSV_INFERRED_TYPES = CLASSIFIED + rf"""
, d AS (
  SELECT file_name, header_fields, fields FROM classified
  WHERE has_header AND line_no <> 1 AND NOT blank AND len(fields) = 31 AND fields <> header_fields
), v AS (
  SELECT file_name, header_fields[i] AS column_name, fields[i] AS v
  FROM d, range(1, 32) t(i) WHERE fields[i] <> ''
), s AS (
  SELECT file_name, column_name, count(*) AS n,
         count(*) FILTER (WHERE NOT regexp_matches(v, '^[+-]?[0-9]+$') OR TRY_CAST(v AS INTEGER) IS NULL) AS not_int,
         count(*) FILTER (WHERE NOT regexp_matches(v, '^[+-]?[0-9]+$') OR TRY_CAST(v AS BIGINT) IS NULL) AS not_long,
         count(*) FILTER (WHERE NOT regexp_matches(v, '{_NUMBER}')) AS not_num
  FROM v GROUP BY 1, 2
), cols AS (
  SELECT DISTINCT file_name, header_fields[i] AS column_name, CAST(i AS INTEGER) AS position
  FROM classified, range(1, 32) t(i) WHERE has_header AND line_no = 1
)
SELECT c.file_name, c.column_name, c.position,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'string' WHEN s.not_int = 0 THEN 'int'
            WHEN s.not_long = 0 THEN 'bigint' WHEN s.not_num = 0 THEN 'double' ELSE 'string' END AS inferred_type
FROM cols c LEFT JOIN s USING (file_name, column_name)
"""
