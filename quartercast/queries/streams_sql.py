"""DuckDB SQL for the expected results of the streaming queries after all input has been processed."""

from quartercast.queries.sales_sql import COMPANY_LINES
from quartercast.queries.trials_sql import WINNERS_BY_VERSION
from quartercast.queries.windows_sql import CALENDAR

STREAM_BEST_TRIALS = f"""
SELECT c.*, look_back, epochs, batch_size, test_rmse
FROM (
    SELECT model_version, company, count(*) AS trials, count(train_rmse) AS scored_trials
    FROM search_trials GROUP BY ALL
) c
LEFT JOIN ({WINNERS_BY_VERSION}) w USING (model_version, company)
"""

STREAM_NEWLY_ELIGIBLE_COMPANIES = f"""
WITH days AS (SELECT company, sale_date, min(loaded_at) AS known_at FROM ({COMPANY_LINES}) GROUP BY ALL),
moments AS (
    SELECT company, known_at AS eligible_at FROM days
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY known_at) = 701
)
SELECT company, eligible_at, count(*) AS active_days
FROM moments JOIN days USING (company) WHERE known_at <= eligible_at GROUP BY ALL
"""

STREAM_CLOSED_WINDOWS = f"""
SELECT company, window_start, window_end,
       coalesce(sum(final_price) FILTER (loaded_at::DATE <= window_end), 0)::DOUBLE AS amount,
       coalesce(sum(final_price) FILTER (loaded_at::DATE > window_end), 0)::DOUBLE AS late_amount
FROM ({COMPANY_LINES}) l JOIN ({CALENDAR}) c ON sale_date > window_start AND sale_date < window_end
GROUP BY ALL
"""
