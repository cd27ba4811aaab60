"""Per-company sales analytics and forecasting on Apache Spark.

`cold_start` performs the initial setup and `weekly_run` is the recurring job. They are built from
`update_sales_ledger`, `refresh_windows`, `train_company_models` and `weekly_forecast`.
"""

from quartercast.plans.forecast import (
    export_weekly_forecast,
    past_forecasts,
    quarter_ahead_forecast,
    weekly_forecast,
)
from quartercast.session import create_session
from quartercast.settings import Calendar, SearchGrid
from quartercast.sources.registry import Registry
from quartercast.sources.tables import Tables, Warehouse
from quartercast.sources.window_store import WindowStore

__all__ = [
    "Calendar",
    "Registry",
    "SearchGrid",
    "Tables",
    "Warehouse",
    "WindowStore",
    "create_session",
    "export_weekly_forecast",
    "past_forecasts",
    "quarter_ahead_forecast",
    "weekly_forecast",
]
