"""Explicit schemas for all stored tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)
VECTOR = ArrayType(DOUBLE)


def build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_WINDOW_KEY = {"company": TEXT, "window_start": DAY, "window_end": DAY}
_HYPERPARAMETERS = {"look_back": INT, "epochs": INT, "batch_size": INT}
_TRIAL_KEY = {"model_version": TEXT, "company": TEXT, **_HYPERPARAMETERS}
_SCORES = {"train_rmse": DOUBLE, "test_rmse": DOUBLE}
_WEIGHTS = {
    "kernel": ArrayType(VECTOR),
    "bias": VECTOR,
    "dense_w": VECTOR,
    "dense_b": DOUBLE,
}

PRODUCT_SALES = build_struct(order_key=LONG, final_price=PRICE, loaded_at=TIMESTAMP_NTZ)
SALES_ORDERS = build_struct(
    order_key=LONG,
    delivered_on=TIMESTAMP_NTZ,
    customer_email_domain=TEXT,
    billing_account_id=LONG,
    contract_id=LONG,
    loaded_at=TIMESTAMP_NTZ,
)
BILLING_ACCOUNTS = build_struct(id=LONG, invoice_email=TEXT)
DOMAIN_INDUSTRY = build_struct(domain=TEXT, industry=TEXT)
PUBLIC_DOMAINS = build_struct(domain=TEXT)

WINDOW_STORE = build_struct(**_WINDOW_KEY, amount=PRICE, written_at=TIMESTAMP_NTZ)
WINDOWS = build_struct(**_WINDOW_KEY, amount=TOTAL)
WINDOW_FILES = build_struct(file_key=TEXT, body=TEXT)
WINDOW_PARTS = build_struct(
    **_WINDOW_KEY, amount=TOTAL, late_amount=TOTAL, batch_id=LONG
)
FORECAST = build_struct(
    **_WINDOW_KEY,
    amount=TOTAL,
    amount_lag=TOTAL,
    change_ratio=DOUBLE,
    predicted_amount=DOUBLE,
)

SEARCH_TRIALS = build_struct(**_TRIAL_KEY, **_SCORES)
TRIAL_POSITIONS = build_struct(**_TRIAL_KEY, row_no=LONG)
SAVED_MODELS = build_struct(**_TRIAL_KEY, **_WEIGHTS)
VERSION_POINTER = build_struct(revision=LONG, model_version=TEXT, set_at=TIMESTAMP_NTZ)

# Scaler parameters and scores are set for models trained under this version, and null for copied models.
REGISTERED_MODELS = build_struct(
    **_TRIAL_KEY, **_WEIGHTS, lo=DOUBLE, span=DOUBLE, **_SCORES
)
POOLED_MODEL = build_struct(look_back=INT, **_WEIGHTS)

COMPANY_DAYS = build_struct(company=TEXT, sale_date=DAY, known_at=TIMESTAMP_NTZ)
ELIGIBILITY_NOTICES = build_struct(
    company=TEXT, eligible_at=TIMESTAMP_NTZ, active_days=LONG
)
SEARCH_LEADERS = build_struct(
    model_version=TEXT,
    company=TEXT,
    trials=LONG,
    scored_trials=LONG,
    **_HYPERPARAMETERS,
    test_rmse=DOUBLE,
)

_PAYER = build_struct(billing_account_id=LONG, customer_email_domain=TEXT)
LEDGER_TABLES = {
    "order_totals": build_struct(order_key=LONG, amount=TOTAL),
    "order_rows": build_struct(order_key=LONG, payer=_PAYER, sale_date=DAY, rows=LONG),
    "payer_sales": build_struct(
        payer=_PAYER, sale_date=DAY, amount=TOTAL, late_order_amount=TOTAL
    ),
    "changes": build_struct(
        run_no=INT,
        company=TEXT,
        sale_date=DAY,
        amount_before=TOTAL,
        amount=TOTAL,
        late_order_amount=TOTAL,
    ),
    "payers": build_struct(
        payer=_PAYER,
        company=TEXT,
        copies=LONG,
        moved_from=build_struct(company=TEXT, copies=LONG),
    ),
    "activity": build_struct(company=TEXT, active_days=LONG),
    "booked_files": build_struct(file_path=TEXT, file_size=LONG, modified_micros=LONG),
    "runs": build_struct(run_no=INT, cut_off=TIMESTAMP_NTZ),
    "balances": build_struct(company=TEXT, sale_date=DAY, amount=TOTAL),
    "compactions": build_struct(runs=INT),
}

TABLES = {
    "product_sales": PRODUCT_SALES,
    "sales_orders": SALES_ORDERS,
    "billing_accounts": BILLING_ACCOUNTS,
    "domain_industry": DOMAIN_INDUSTRY,
    "public_domains": PUBLIC_DOMAINS,
    "window_store": WINDOW_STORE,
    "window_files": WINDOW_FILES,
    "search_trials": SEARCH_TRIALS,
    "saved_models": SAVED_MODELS,
    "version_pointer": VERSION_POINTER,
}
