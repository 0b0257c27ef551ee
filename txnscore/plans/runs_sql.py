"""Reference SQL (DuckDB dialect) for the run-ledger and model-file jobs."""

from txnscore.plans.prediction_log_sql import RUN_WEIGHTED_METRICS

# One current record per run: latest recorded_at, then finished > failed > started.
CURRENT_RECORDS = """
WITH norm AS (
  SELECT * REPLACE (lower(trim(family)) AS family, trim(status) AS status) FROM train_runs
), cur AS (
  SELECT * FROM norm
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC,
    CASE status WHEN 'finished' THEN 3 WHEN 'failed' THEN 2 WHEN 'started' THEN 1 ELSE 0 END DESC) = 1
), fin AS (
  SELECT *, recorded_at AS finished_at FROM cur WHERE status = 'finished'
), latest AS (
  SELECT * FROM fin QUALIFY row_number() OVER (PARTITION BY family ORDER BY finished_at DESC, run_id DESC) = 1
), files AS (
  SELECT *, array_to_string(string_split(path, '/')[1:2], '/') AS folder,
         substr(path, length(array_to_string(string_split(path, '/')[1:2], '/')) + 2) AS rel
  FROM artifact_files
)
"""

SCORE_HISTORY = CURRENT_RECORDS + """
, h AS (SELECT * FROM fin WHERE accuracy IS NOT NULL AND f1 IS NOT NULL)
SELECT run_id, family, finished_at, data_digest, scored_on, accuracy, f1,
       lag(run_id) OVER w AS prev_run_id, accuracy - lag(accuracy) OVER w AS delta_accuracy,
       f1 - lag(f1) OVER w AS delta_f1
FROM h WINDOW w AS (PARTITION BY family ORDER BY finished_at, run_id)
"""

LATEST_RUN_PER_FAMILY = CURRENT_RECORDS + """
SELECT family, run_id, finished_at, model_path, data_digest FROM latest
"""

BEST_RUN_PER_FAMILY = CURRENT_RECORDS + """
SELECT family, run_id, f1, accuracy, finished_at FROM fin
WHERE scored_on = 'holdout' AND f1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY family ORDER BY f1 DESC, finished_at DESC, run_id DESC) = 1
"""

RUN_STATUS_SUMMARY = CURRENT_RECORDS + """
, st AS (SELECT run_id, min(recorded_at) AS first_started FROM norm WHERE status = 'started' GROUP BY 1)
SELECT family, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE status = 'finished') AS BIGINT) AS n_finished,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE status = 'started') AS BIGINT) AS n_open,
       avg(CASE WHEN status = 'finished' THEN (epoch_us(recorded_at) - epoch_us(first_started)) / 1000000.0 END)
         AS mean_duration_s
FROM cur LEFT JOIN st USING (run_id) GROUP BY family
"""

RUNS_BY_DATA_VERSION = CURRENT_RECORDS + """
, per_run AS (
  SELECT n.data_digest, n.run_id,
         min(n.recorded_at) FILTER (WHERE n.status = 'started') AS first_started,
         max(n.recorded_at) FILTER (WHERE n.status = 'finished') AS last_finished
  FROM norm n GROUP BY 1, 2
)
SELECT p.data_digest, CAST(count(*) AS BIGINT) AS n_runs, list_sort(list_distinct(list(c.family))) AS families,
       CAST(count(*) FILTER (WHERE c.status = 'finished') AS BIGINT) AS n_finished,
       min(p.first_started) AS first_started, max(p.last_finished) AS last_finished
FROM per_run p LEFT JOIN cur c USING (run_id) GROUP BY 1
"""

MODEL_REGISTRY_VIEW = CURRENT_RECORDS + """
SELECT l.family, l.run_id, l.model_path, l.accuracy, l.f1,
       CAST(count(a.path) AS BIGINT) AS n_files, CAST(coalesce(sum(a.length), 0) AS BIGINT) AS n_bytes,
       coalesce(bool_or(a.path = l.model_path || '/metadata/_SUCCESS'), false) AS complete
FROM latest l LEFT JOIN artifact_files a ON starts_with(a.path, l.model_path || '/')
GROUP BY 1, 2, 3, 4, 5
"""

ARTIFACT_MANIFEST = CURRENT_RECORDS + """
SELECT folder, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(length) AS BIGINT) AS n_bytes,
       max(modified_at) AS latest_modified,
       md5(string_agg(rel || ':' || md5(content) || chr(10), '' ORDER BY CAST(rel AS BLOB))) || '.dir' AS digest
FROM files GROUP BY folder
"""

ARTIFACT_RUN_RECONCILIATION = CURRENT_RECORDS + """
, pf AS (SELECT folder, count(*) AS n_files, bool_or(rel = 'metadata/_SUCCESS') AS ok FROM files GROUP BY 1)
, owners AS (SELECT model_path AS folder, max(run_id) AS run_id FROM train_runs
             WHERE model_path IS NOT NULL GROUP BY 1)
, allf AS (SELECT folder FROM pf UNION SELECT folder FROM owners)
SELECT a.folder, o.run_id, c.status AS run_status, CAST(coalesce(pf.n_files, 0) AS BIGINT) AS n_files,
       CASE WHEN o.run_id IS NULL THEN 'orphan' WHEN coalesce(pf.n_files, 0) = 0 THEN 'missing'
            WHEN NOT coalesce(pf.ok, false) THEN 'incomplete' ELSE 'ok' END AS state
FROM allf a LEFT JOIN pf USING (folder) LEFT JOIN owners o USING (folder) LEFT JOIN cur c ON c.run_id = o.run_id
"""

MODEL_METADATA_CATALOG = CURRENT_RECORDS + """
, m AS (SELECT folder, decode(content) AS t FROM files WHERE rel = 'metadata/part-00000')
, j AS (SELECT folder, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END AS o FROM m)
SELECT folder, o ->> 'class' AS model_class, o ->> 'uid' AS uid, o ->> 'sparkVersion' AS spark_version,
       CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT')
            THEN timezone('UTC', make_timestamp(CAST(o ->> 'timestamp' AS BIGINT) * 1000)) END AS saved_at,
       CASE WHEN json_type(o, '$.paramMap') = 'OBJECT' THEN CAST(len(json_keys(o, '$.paramMap')) AS INTEGER) END
         AS n_params
FROM j
"""

MODEL_VERSION_DIFF = CURRENT_RECORDS + """
, cand AS (
  SELECT f.family, f.run_id, f.model_path, f.finished_at FROM fin f
  WHERE f.model_path IS NOT NULL
    AND EXISTS (SELECT 1 FROM artifact_files a WHERE starts_with(a.path, f.model_path || '/'))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY finished_at DESC, run_id DESC) AS rn FROM cand
), p AS (
  SELECT family, max(run_id) FILTER (WHERE rn = 2) AS old_run_id, max(run_id) FILTER (WHERE rn = 1) AS new_run_id,
         max(model_path) FILTER (WHERE rn = 2) AS old_path, max(model_path) FILTER (WHERE rn = 1) AS new_path
  FROM r WHERE rn <= 2 GROUP BY family HAVING count(*) = 2
), o AS (
  SELECT p.family, substr(a.path, length(p.old_path) + 2) AS rel, a.content FROM p
  JOIN artifact_files a ON starts_with(a.path, p.old_path || '/')
), n AS (
  SELECT p.family, substr(a.path, length(p.new_path) + 2) AS rel, a.content FROM p
  JOIN artifact_files a ON starts_with(a.path, p.new_path || '/')
)
SELECT family, rel, p.old_run_id, p.new_run_id,
       CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed'
            WHEN o.content <> n.content THEN 'changed' ELSE 'same' END AS change
FROM o FULL OUTER JOIN n USING (family, rel) JOIN p USING (family)
"""


def _backfill() -> str:
    return CURRENT_RECORDS + f"""
, wm AS ({RUN_WEIGHTED_METRICS})
, j AS (
  SELECT c.*, w.accuracy AS ca, w."precision" AS cp, w.recall AS cr, w.f1 AS cf,
         (c.accuracy IS NULL AND c."precision" IS NULL AND c.recall IS NULL AND c.f1 IS NULL) AS none_rec
  FROM cur c LEFT JOIN wm w ON w.run_id = c.run_id AND w.n > 0
), k AS (SELECT *, none_rec AND status = 'finished' AND ca IS NOT NULL AS fill FROM j)
SELECT run_id, family, status, recorded_at, model_path, scored_on,
       CASE WHEN fill THEN ca ELSE accuracy END AS accuracy,
       CASE WHEN fill THEN cp ELSE "precision" END AS "precision",
       CASE WHEN fill THEN cr ELSE recall END AS recall,
       CASE WHEN fill THEN cf ELSE f1 END AS f1,
       CASE WHEN NOT none_rec THEN 'recorded' WHEN fill THEN 'computed' END AS score_source
FROM k
"""


BACKFILL_RUN_SCORES = _backfill()
