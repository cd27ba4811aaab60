"""DuckDB reference SQL for the sample and forecast queries, using window functions over full series, not blocks."""

from quartercast.queries.trials_sql import (
    BEST_TRIALS,
    LOAD_MODELS,
    READ_TRIALS,
    SELECT_BEST_MODELS,
    TRIAL_KEY,
    WINNERS_BY_VERSION,
    WRITE_MODELS,
)
from quartercast.queries.windows_sql import DEDUPE_ROWS, SYMMETRIC_CHANGE

_SCALED_SERIES = """
SELECT *, (amount::DOUBLE - lo) / span AS scaled FROM (
    SELECT *, count(*) OVER whole AS length, min(amount::DOUBLE) OVER whole AS lo,
           coalesce(nullif(max(amount::DOUBLE) OVER whole - min(amount::DOUBLE) OVER whole, 0), 1) AS span
    FROM numbered WINDOW whole AS (PARTITION BY company)
)
"""

TRAINING_SERIES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY window_end, amount) AS row_no FROM ({DEDUPE_ROWS})
)
SELECT *, CASE WHEN row_no <= floor(0.67 * length) THEN 'train' ELSE 'test' END AS split FROM ({_SCALED_SERIES})
"""

FORECAST_SERIES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY window_end, amount, amount_lag) AS row_no
    FROM ({SYMMETRIC_CHANGE})
) {_SCALED_SERIES}
"""

MINMAX_SCALE = f"SELECT company, row_no, window_end, amount, lo, span, scaled FROM ({TRAINING_SERIES})"

CHRONOLOGICAL_SPLIT = (
    f"SELECT company, row_no, window_end, amount, split FROM ({TRAINING_SERIES})"
)

_LABELLED_SAMPLES = f"""
SELECT company, look_back, row_no, window_end, split,
       list(scaled) OVER (in_split ROWS BETWEEN look_back PRECEDING AND 1 PRECEDING) AS features,
       scaled AS label, lead(row_no) OVER in_split IS NOT NULL AS used, span
FROM ({TRAINING_SERIES}) JOIN look_backs USING (company)
WINDOW in_split AS (PARTITION BY company, look_back, split ORDER BY row_no)
QUALIFY len(features) = look_back
"""

TRAINING_SAMPLES = f"""
WITH look_backs AS (SELECT DISTINCT company, unnest([5, 15, 25]) AS look_back FROM window_store)
SELECT * EXCLUDE (span) FROM ({_LABELLED_SAMPLES})
"""

TRIAL_SERIES = f"""
WITH look_backs AS (SELECT DISTINCT company, look_back FROM search_trials)
SELECT {TRIAL_KEY}, s.lo, s.span,
       count(*) FILTER (used AND split = 'train') AS train_samples,
       count(*) FILTER (used AND split = 'test') AS test_samples
FROM ({READ_TRIALS}) t
JOIN (SELECT DISTINCT company, lo, span FROM ({TRAINING_SERIES})) s USING (company)
LEFT JOIN ({_LABELLED_SAMPLES}) l USING (company, look_back)
GROUP BY ALL
"""

SCORABLE_SERIES = f"SELECT company, row_no, window_end, amount, amount_lag FROM ({FORECAST_SERIES}) WHERE length > 10"

SCORING_SAMPLES = f"""
SELECT company, row_no, window_end, look_back, lo, span,
       list(scaled) OVER (PARTITION BY company ORDER BY row_no ROWS look_back - 1 PRECEDING) AS features
FROM ({FORECAST_SERIES}) s JOIN ({BEST_TRIALS}) w USING (company)
WHERE length > 10
QUALIFY len(features) = look_back
"""

_NETWORK_OUTPUT = """(dense_b + list_sum([
    dense_w[u] / (1 + exp(-list_dot_product(kernel[8 + u], features) - bias[8 + u]))
    * tanh(tanh(list_dot_product(kernel[4 + u], features) + bias[4 + u])
           / (1 + exp(-list_dot_product(kernel[u], features) - bias[u])))
    FOR u IN [1, 2, 3, 4]
]))"""

SCORE_SAMPLES = f"""
SELECT company, row_no, window_end, look_back, lo, span, {_NETWORK_OUTPUT} AS prediction
FROM ({SCORING_SAMPLES}) s JOIN ({LOAD_MODELS}) m USING (company, look_back)
"""

INVERSE_SCALE = f"SELECT company, row_no, window_end, prediction * span + lo AS next_amount FROM ({SCORE_SAMPLES})"

FUTURE_ROWS = f"""
SELECT company, max(row_no) + 1 AS row_no, max(window_end) - 84 AS window_start, max(window_end) + 7 AS window_end
FROM ({SCORE_SAMPLES}) GROUP BY company
"""

FORECAST_NEXT_WEEK = f"""
SELECT r.company, r.row_no, r.window_start, r.window_end, r.amount, r.amount_lag, r.change_ratio,
       coalesce(p.next_amount, 0) AS predicted_amount
FROM (FROM ({FORECAST_SERIES}) UNION ALL BY NAME {FUTURE_ROWS}) r
LEFT JOIN ({INVERSE_SCALE}) p ON p.company = r.company AND p.row_no + 1 = r.row_no
"""

FITTED_HISTORY = f"""
SELECT company, row_no, window_end, amount, predicted_amount FROM ({FORECAST_NEXT_WEEK}) WHERE amount IS NOT NULL
"""

EXPORT_FORECAST = f"SELECT * EXCLUDE (row_no) FROM ({FORECAST_NEXT_WEEK})"

FORECAST_QUARTER_AHEAD = f"""
WITH RECURSIVE weeks AS (
    SELECT company, 0 AS weeks_ahead, window_end, lo, span, features, kernel, bias, dense_w, dense_b
    FROM (FROM ({SCORING_SAMPLES}) QUALIFY row_no = max(row_no) OVER (PARTITION BY company)) s
    JOIN ({LOAD_MODELS}) m USING (company, look_back)
    UNION ALL
    SELECT company, weeks_ahead + 1, window_end + 7, lo, span, list_append(features[2:], {_NETWORK_OUTPUT}),
           kernel, bias, dense_w, dense_b
    FROM weeks WHERE weeks_ahead < 13
)
SELECT company, weeks_ahead, window_end - 91 AS window_start, window_end, features[-1] * span + lo AS predicted_amount
FROM weeks WHERE weeks_ahead > 0
"""

REPLAY_PAST_FORECASTS = f"""
WITH runs AS (
    SELECT run_date, arg_max(model_version, revision) AS model_version
    FROM (SELECT DISTINCT written_at::DATE AS run_date FROM window_store)
    JOIN version_pointer ON set_at::DATE <= run_date
    GROUP BY run_date
), seen AS (
    SELECT DISTINCT run_date, model_version, company, window_start, window_end, amount
    FROM runs JOIN window_store ON written_at::DATE <= run_date AND amount IS NOT NULL
), series AS (
    SELECT c.run_date, c.model_version, c.company, max(c.window_end) + 7 AS window_end,
           list(c.amount::DOUBLE ORDER BY c.window_end, c.amount, p.amount) AS amounts, min(c.amount::DOUBLE) AS lo,
           coalesce(nullif(max(c.amount::DOUBLE) - min(c.amount::DOUBLE), 0), 1) AS span
    FROM seen c JOIN seen p ON c.run_date = p.run_date AND c.company = p.company AND c.window_start = p.window_end
    GROUP BY ALL
), scored AS (
    SELECT *, [(amount - lo) / span FOR amount IN amounts[-look_back:]] AS features
    FROM series
    JOIN ({WINNERS_BY_VERSION}) w USING (model_version, company)
    JOIN ({WRITE_MODELS}) m USING (model_version, {TRIAL_KEY})
    WHERE len(amounts) > 10 AND len(amounts) >= look_back
), actuals AS (
    SELECT company, window_end, first(amount ORDER BY written_at DESC, amount DESC)::DOUBLE AS actual_amount
    FROM window_store WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT run_date, company, model_version, window_end, amounts[-1] AS last_amount,
       {_NETWORK_OUTPUT} * span + lo AS predicted_amount, actual_amount
FROM scored LEFT JOIN actuals USING (company, window_end)
"""

FORECAST_BACKTEST = f"""
WITH errors AS (
    SELECT company, predicted_amount - amount::DOUBLE AS error,
           (lag(amount) OVER (PARTITION BY company ORDER BY row_no) - amount)::DOUBLE AS naive
    FROM ({FITTED_HISTORY}) h JOIN ({LOAD_MODELS}) m USING (company)
    QUALIFY row_no > look_back AND count(*) OVER (PARTITION BY company) > 10
)
SELECT company, count(*) AS fitted_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       avg(error) AS mean_error, sqrt(avg(naive * naive)) AS naive_rmse, 1 - rmse / nullif(naive_rmse, 0) AS skill
FROM errors GROUP BY company
"""

FORECAST_ALARMS = f"""
SELECT company, row_no, window_end, amount::DOUBLE AS amount, predicted_amount, test_rmse,
       (amount::DOUBLE - predicted_amount) / test_rmse AS deviation,
       CASE WHEN deviation < 0 THEN 'drop' ELSE 'surge' END AS direction,
       window_end = max(window_end) OVER (PARTITION BY company) AS is_latest
FROM ({FITTED_HISTORY}) h JOIN ({LOAD_MODELS}) m USING (company)
WHERE test_rmse > 0
QUALIFY row_no > look_back AND count(*) OVER (PARTITION BY company) > 10 AND abs(deviation) > 3
"""

FORECAST_COVERAGE = f"""
WITH companies AS (SELECT company FROM window_store UNION SELECT company FROM ({READ_TRIALS})),
counted AS (
    SELECT company, count(window_end) AS observations
    FROM companies LEFT JOIN ({SYMMETRIC_CHANGE}) USING (company) GROUP BY ALL
)
SELECT company, observations, look_back,
       CASE WHEN company NOT IN (SELECT company FROM ({READ_TRIALS})) THEN 'no_trials'
            WHEN look_back IS NULL THEN 'not_trained'
            WHEN kernel IS NULL THEN 'no_model'
            WHEN observations <= 10 OR observations < look_back THEN 'too_short'
            ELSE 'scored' END AS status
FROM counted LEFT JOIN ({SELECT_BEST_MODELS}) USING (company)
"""

_MODEL_ERRORS = f"""
look_backs AS (SELECT DISTINCT company, look_back FROM models),
errors AS (
    SELECT model_version, {TRIAL_KEY}, split, ({_NETWORK_OUTPUT} - label) * span AS error
    FROM models LEFT JOIN (FROM ({_LABELLED_SAMPLES}) WHERE used) USING (company, look_back)
)
SELECT model_version, {TRIAL_KEY},
       count(*) FILTER (split = 'train') AS train_samples, count(*) FILTER (split = 'test') AS test_samples,
       sqrt(avg(error * error) FILTER (split = 'train')) AS train_rmse,
       sqrt(avg(error * error) FILTER (split = 'test')) AS test_rmse
FROM errors GROUP BY ALL
"""

EVALUATE_SAVED_MODELS = f"WITH models AS ({WRITE_MODELS}), {_MODEL_ERRORS}"

DEPLOYED_MODEL_ERRORS = f"""
SELECT {TRIAL_KEY}, train_rmse, test_rmse
FROM (WITH models AS (FROM ({SELECT_BEST_MODELS}) WHERE kernel IS NOT NULL), {_MODEL_ERRORS})
WHERE company IN (SELECT company FROM ({DEDUPE_ROWS}))
"""
