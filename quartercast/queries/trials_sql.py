"""DuckDB SQL equivalents of the trial table and model registry queries."""

CURRENT_VERSION = "(SELECT arg_max(model_version, revision) FROM version_pointer)"
TRIAL_KEY = "company, look_back, epochs, batch_size"
_BEST_TRIAL_ORDER = "test_rmse NULLS LAST, look_back, epochs, batch_size"

WRITE_TRIALS = "SELECT * FROM search_trials"

WRITE_MODELS = "SELECT DISTINCT * FROM saved_models"

READ_TRIALS = f"SELECT * FROM search_trials WHERE model_version = {CURRENT_VERSION}"

COMPLETED_TRIALS = f"{READ_TRIALS} AND train_rmse IS NOT NULL"

TRIAL_GRID = f"""
SELECT {TRIAL_KEY}, NULL::DOUBLE AS train_rmse, NULL::DOUBLE AS test_rmse
FROM (SELECT DISTINCT company FROM window_store),
     unnest([5, 15, 25]) l(look_back), unnest([50, 100]) e(epochs), unnest([10, 30, 50, 100]) b(batch_size)
"""

PENDING_TRIALS = f"""
WITH ordered AS (SELECT *, row_number() OVER (ORDER BY {TRIAL_KEY}) AS place FROM ({READ_TRIALS}))
SELECT {TRIAL_KEY}, train_rmse IS NULL AS unscored, row_number() OVER (ORDER BY place) AS run_order
FROM ordered WHERE place >= (SELECT coalesce(min(place), 1) FROM ordered WHERE train_rmse IS NULL)
"""

IMPORT_TRIAL_TABLES = f"""
SELECT *, row_no >= coalesce(min(row_no) FILTER (train_rmse IS NULL) OVER (PARTITION BY model_version), 1) AS is_due
FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY {TRIAL_KEY}) AS row_no FROM search_trials)
"""

WINNERS_BY_VERSION = f"""
SELECT * FROM search_trials WHERE train_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_version, company ORDER BY {_BEST_TRIAL_ORDER}) = 1
"""

BEST_TRIALS = f"SELECT * EXCLUDE (model_version) FROM ({WINNERS_BY_VERSION}) WHERE model_version = {CURRENT_VERSION}"

SELECT_BEST_MODELS = f"""
SELECT {TRIAL_KEY}, model_version, train_rmse, test_rmse, kernel, bias, dense_w, dense_b
FROM ({WINNERS_BY_VERSION}) w LEFT JOIN ({WRITE_MODELS}) m USING (model_version, {TRIAL_KEY})
WHERE model_version = {CURRENT_VERSION}
"""

LOAD_MODELS = f"SELECT * EXCLUDE (model_version) FROM ({SELECT_BEST_MODELS}) WHERE kernel IS NOT NULL"

LABEL_MODELS = f"""
SELECT *, count(*) OVER (PARTITION BY model_version, model_name) AS sharing_trials,
       strptime(model_version, '%m_%d_%Y')::DATE AS version_date
FROM (
    SELECT model_version, {TRIAL_KEY},
           concat(split_part(company, '.', 1), '_lookback', look_back, '_epoch', epochs, '_batch', batch_size)
           AS model_name
    FROM search_trials
)
"""

SEARCH_PROGRESS = f"""
SELECT model_version, count(*) AS trials, count(*) FILTER (train_rmse IS NULL) AS pending_trials,
       ((200 * pending_trials + trials) // (2 * trials)) / 100 AS pending_fraction,
       count(DISTINCT company) AS companies,
       companies - count(DISTINCT company) FILTER (train_rmse IS NULL) AS finished_companies,
       model_version = {CURRENT_VERSION} AS is_current
FROM search_trials GROUP BY model_version
"""

HYPERPARAMETER_LEADERBOARD = f"""
SELECT look_back, epochs, batch_size, count(*) AS companies, count(*) FILTER (place = 1) AS wins,
       avg(place) AS mean_rank, avg(test_rmse / train_rmse) FILTER (train_rmse > 0) AS mean_overfit
FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY {_BEST_TRIAL_ORDER}) AS place FROM ({COMPLETED_TRIALS}))
GROUP BY ALL
"""

WINNER_CHANGES_BY_VERSION = f"""
SELECT company, model_version, look_back, epochs, batch_size, test_rmse,
       lag(model_version) OVER by_date AS previous_version,
       [look_back, epochs, batch_size] <> lag([look_back, epochs, batch_size]) OVER by_date AS settings_changed,
       test_rmse - lag(test_rmse) OVER by_date AS rmse_change
FROM ({WINNERS_BY_VERSION})
WINDOW by_date AS (PARTITION BY company ORDER BY strptime(model_version, '%m_%d_%Y'))
"""

MODEL_REGISTRY_AUDIT = f"""
SELECT model_version, company, count(t.train_rmse) AS scored_trials, count(m.dense_b) AS models,
       count(t.train_rmse) FILTER (m.dense_b IS NULL) AS missing_models,
       count(m.dense_b) FILTER (t.train_rmse IS NULL) AS stray_models,
       bool_or(m.dense_b IS NOT NULL) FILTER (w.train_rmse IS NOT NULL) AS winner_saved
FROM search_trials t
LEFT JOIN ({WINNERS_BY_VERSION}) w USING (model_version, {TRIAL_KEY})
FULL JOIN ({WRITE_MODELS}) m USING (model_version, {TRIAL_KEY})
GROUP BY ALL
"""

EXTEND_TRIAL_GRID = f"""
SELECT {TRIAL_KEY}, train_rmse, test_rmse, false AS is_new FROM ({READ_TRIALS})
UNION ALL
SELECT *, true FROM ({TRIAL_GRID}) g ANTI JOIN ({READ_TRIALS}) t USING ({TRIAL_KEY})
"""

MERGE_TRIAL_SCORES = f"""
WITH old AS ({READ_TRIALS}), new AS (FROM search_trials WHERE model_version = '08_31_2022' AND train_rmse IS NOT NULL)
SELECT * EXCLUDE (model_version) FROM (
    SELECT *, 'kept' AS action FROM old ANTI JOIN new USING ({TRIAL_KEY})
    UNION ALL SELECT *, 'updated' FROM new SEMI JOIN old USING ({TRIAL_KEY})
    UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN old USING ({TRIAL_KEY})
)
"""

PUBLISH_MODEL_VERSION = f"""
WITH pointer AS (
    SELECT revision, model_version FROM version_pointer
    UNION ALL
    SELECT max(revision) + 1, '08_31_2022' FROM version_pointer
    HAVING {CURRENT_VERSION} <> '08_31_2022' AND '08_31_2022' IN (SELECT model_version FROM search_trials)
)
SELECT revision, model_version,
       (SELECT count(*) FROM search_trials t WHERE t.model_version = p.model_version) AS trials,
       (SELECT count(train_rmse) FROM search_trials t WHERE t.model_version = p.model_version) AS scored_trials,
       (SELECT count(*) FROM ({WRITE_MODELS}) m WHERE m.model_version = p.model_version) AS models,
       revision = max(revision) OVER () AS is_current
FROM pointer p
"""
