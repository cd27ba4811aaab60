"""DuckDB reference SQL for the weekly run: the forecast query over the refreshed windows instead of the stored ones."""

from quartercast.queries.forecasts_sql import FORECAST_NEXT_WEEK
from quartercast.queries.windows_sql import REFRESH_WINDOWS

WEEKLY_FORECAST_RUN = f"""
WITH refreshed AS MATERIALIZED ({REFRESH_WINDOWS})
SELECT * REPLACE (amount::DOUBLE AS amount, amount_lag::DOUBLE AS amount_lag)
FROM ({FORECAST_NEXT_WEEK.replace("window_store", "refreshed")})
"""
