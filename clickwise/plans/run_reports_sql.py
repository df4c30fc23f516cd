"""Reference SQL (DuckDB dialect) for the run-log and search-space queries.

Each constant states what the query of the same name in ``run_reports``
returns, over ``sweep_runs`` and ``sweep_space`` registered as views.
"""

from __future__ import annotations

from clickwise.spec import TRIAL_DEFAULTS

_CLEAN_AUC = "CASE WHEN isnan(summary.val_auc) THEN NULL ELSE summary.val_auc END"

LATEST_RUN_RECORDS_SQL = f"""
SELECT * FROM sweep_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, {_CLEAN_AUC} DESC NULLS LAST) = 1
"""

FILTER_RUNS_BY_TAG_SQL = (
    "SELECT run_id, updated_at, tags FROM sweep_runs WHERE coalesce(list_contains(tags, 'ctr_sweep'), false)"
)

FLATTEN_RUNS_SQL = f"""
SELECT run_id, name, {_CLEAN_AUC} AS val_auc, config.hash_bins AS hash_bins, config.regParam AS regParam,
       config.elasticNetParam AS elasticNetParam, config.maxIter AS maxIter,
       config.sample_fraction AS sample_fraction, created_at
FROM sweep_runs
"""

_TYPES = {"hash_bins": "INTEGER", "regParam": "DOUBLE", "elasticNetParam": "DOUBLE", "maxIter": "INTEGER",
          "sample_fraction": "DOUBLE", "seed": "INTEGER"}


def _resolved(name: str) -> str:
    return f"CAST(coalesce(config.{name}, {TRIAL_DEFAULTS[name]}) AS {_TYPES[name]})"


RESOLVE_TRIAL_CONFIG_SQL = (
    "SELECT run_id, "
    + ", ".join(f"{_resolved(s)} AS {s}" for s in _TYPES)
    + ", CAST(" + " + ".join(f"(CASE WHEN config.{s} IS NULL THEN 1 ELSE 0 END)" for s in _TYPES)
    + f" AS INTEGER) AS defaulted FROM ({LATEST_RUN_RECORDS_SQL})"
)

_RANKED = f"""
WITH f AS (SELECT run_id, name, {_CLEAN_AUC} AS val_auc, config.hash_bins AS hash_bins,
                  config.regParam AS regParam, config.elasticNetParam AS elasticNetParam,
                  config.maxIter AS maxIter, config.sample_fraction AS sample_fraction, created_at
           FROM ({LATEST_RUN_RECORDS_SQL}) WHERE coalesce(list_contains(tags, 'ctr_sweep'), false))
SELECT CAST(row_number() OVER (ORDER BY val_auc DESC NULLS LAST, created_at ASC, run_id ASC) AS INTEGER) AS rank,
       run_id, name, val_auc, hash_bins, regParam, elasticNetParam, maxIter, sample_fraction, created_at
FROM f
"""

BUILD_LEADERBOARD_SQL = _RANKED

TOP_RUNS_SQL = f"SELECT * FROM ({_RANKED}) WHERE rank <= 10"

BEST_TRIAL_PER_SWEEP_SQL = f"""
WITH l AS (SELECT sweep_id, run_id, created_at, {_CLEAN_AUC} AS a FROM ({LATEST_RUN_RECORDS_SQL})
           WHERE sweep_id IS NOT NULL),
c AS (SELECT sweep_id, count(*) AS runs FROM l GROUP BY sweep_id),
b AS (SELECT sweep_id, run_id, a, row_number() OVER (PARTITION BY sweep_id ORDER BY a DESC, created_at, run_id) AS rn
      FROM l WHERE a IS NOT NULL),
s AS (SELECT DISTINCT sweep_id, sweep_name FROM sweep_space)
SELECT s.sweep_id, s.sweep_name, CAST(coalesce(c.runs, 0) AS BIGINT) AS runs, b.run_id, b.a AS val_auc
FROM s LEFT JOIN c ON c.sweep_id = s.sweep_id LEFT JOIN b ON b.sweep_id = s.sweep_id AND b.rn = 1
"""

SWEEP_PROGRESS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_RUN_RECORDS_SQL}) WHERE sweep_id IS NOT NULL),
c AS (SELECT sweep_id, count(*) AS runs, count(*) FILTER (WHERE state = 'finished') AS finished,
             count(*) FILTER (WHERE {_CLEAN_AUC} IS NOT NULL) AS scored, min(created_at) AS first_created
      FROM l GROUP BY sweep_id),
u AS (SELECT sweep_id, max(updated_at) AS last_updated FROM sweep_runs WHERE sweep_id IS NOT NULL GROUP BY sweep_id),
s AS (SELECT DISTINCT sweep_id FROM sweep_space)
SELECT s.sweep_id, CAST(coalesce(runs, 0) AS BIGINT) AS runs, CAST(coalesce(finished, 0) AS BIGINT) AS finished,
       CAST(coalesce(scored, 0) AS BIGINT) AS scored, first_created, last_updated
FROM s LEFT JOIN c ON c.sweep_id = s.sweep_id LEFT JOIN u ON u.sweep_id = s.sweep_id
"""

PARAM_EFFECT_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{p}' AS param, CAST({_resolved(p)} AS DOUBLE) AS value, count(*) AS runs, avg(a) AS mean_auc, "
    f"max(a) AS max_auc FROM (SELECT *, {_CLEAN_AUC} AS a FROM ({LATEST_RUN_RECORDS_SQL})) WHERE a IS NOT NULL "
    f"GROUP BY 2"
    for p in ("hash_bins", "maxIter", "sample_fraction")
)

_GRID_VALUES = """
WITH p AS (SELECT sweep_id, param,
                  CASE distribution
                    WHEN 'uniform' THEN list_distinct([min_value, (min_value + max_value) / 2, max_value])
                    WHEN 'choice' THEN list_distinct(choices)
                    ELSE [choices[1]] END AS vals
           FROM sweep_space),
v AS (SELECT sweep_id, param, unnest(vals) AS val FROM p)
"""

GRID_SEARCH_TRIALS_SQL = _GRID_VALUES + """
SELECT DISTINCT h.sweep_id, CAST(round(h.val) AS INTEGER) AS hash_bins, r.val AS regParam,
       e.val AS elasticNetParam, CAST(round(m.val) AS INTEGER) AS maxIter, f.val AS sample_fraction,
       CAST(round(s.val) AS INTEGER) AS seed
FROM (SELECT * FROM v WHERE param = 'hash_bins') h
JOIN (SELECT * FROM v WHERE param = 'regParam') r ON r.sweep_id = h.sweep_id
JOIN (SELECT * FROM v WHERE param = 'elasticNetParam') e ON e.sweep_id = h.sweep_id
JOIN (SELECT * FROM v WHERE param = 'maxIter') m ON m.sweep_id = h.sweep_id
JOIN (SELECT * FROM v WHERE param = 'sample_fraction') f ON f.sweep_id = h.sweep_id
JOIN (SELECT * FROM v WHERE param = 'seed') s ON s.sweep_id = h.sweep_id
"""

RESUME_GRID_SWEEP_SQL = f"""
WITH g AS ({GRID_SEARCH_TRIALS_SQL}),
d AS (SELECT DISTINCT sweep_id, {", ".join(f"{_resolved(s)} AS {s}" for s in _TYPES)}
      FROM ({LATEST_RUN_RECORDS_SQL}) WHERE state = 'finished' AND sweep_id IS NOT NULL)
SELECT g.* FROM g WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.sweep_id = g.sweep_id AND {" AND ".join(f"d.{s} = g.{s}" for s in _TYPES)})
"""
