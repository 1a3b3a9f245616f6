"""Declared schemas of the raw finance and operations tables.

Scans use a declared schema instead of an inferred one; ``sources.tables``
compares it with the stored one first, as Spark alone would read a missing
column as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_MASTER = _struct(
    ("customer_num_sk", S), ("source_system", S), ("customer_name", S), ("customer_type", S),
    ("customer_country", S), ("customer_country_name", S), ("customer_classification", S),
    ("customer_account_group", S), ("duns_number", S), ("mdm_customer_global_ultimate_duns", S),
    ("mdm_customer_global_ultimate_name", S), ("mdm_customer_full_name", S),
    ("load_ts", TS), ("update_ts", TS),
)

SALES_ORDERS = _struct(
    ("order_id", S), ("order_line", I), ("source_system", S), ("company_code", S),
    ("customer_id", S), ("order_number", S), ("order_date", D), ("order_type", S),
    ("order_status", S), ("order_quantity", dec(18, 3)), ("order_amount_lcl", dec(18, 2)),
    ("order_amount_usd", dec(18, 2)), ("currency_code", S), ("sales_org", S), ("sales_office", S),
    ("profit_center", S), ("distribution_channel", S), ("division", S), ("material_number", S),
    ("material_description", S), ("product_hierarchy", S), ("created_by", S),
    ("created_date", TS), ("changed_by", S), ("changed_date", TS),
)

INVOICES = _struct(
    ("invoice_id", S), ("invoice_line", I), ("source_system", S), ("company_code", S),
    ("order_id", S), ("order_line", I), ("invoice_number", S), ("invoice_date", D),
    ("posting_date", D), ("invoice_type", S), ("invoice_status", S), ("billing_document", S),
    ("invoice_quantity", dec(18, 3)), ("invoice_amount_lcl", dec(18, 2)),
    ("invoice_amount_usd", dec(18, 2)), ("tax_amount_lcl", dec(18, 2)),
    ("freight_amount_lcl", dec(18, 2)), ("currency_code", S), ("payment_terms_code", S),
    ("gl_account", S), ("cost_center", S), ("profit_center", S), ("sales_org", S),
    ("created_by", S), ("created_date", TS),
)

PAYMENTS = _struct(
    ("payment_id", S), ("source_system", S), ("company_code", S), ("invoice_id", S),
    ("invoice_line", I), ("payment_reference", S), ("payment_date", D), ("clearing_date", D),
    ("value_date", D), ("payment_method_code", S), ("payment_type", S),
    ("payment_amount_lcl", dec(18, 2)), ("payment_amount_usd", dec(18, 2)),
    ("discount_amount_lcl", dec(18, 2)), ("currency_code", S), ("bank_account_id", S),
    ("payment_status", S), ("cleared_flag", B), ("reconciled_flag", B), ("reversed_flag", B),
    ("gl_account", S), ("profit_center", S), ("cost_center", S), ("created_by", S),
    ("created_date", TS),
)

PAYMENT_TERMS = _struct(
    ("payment_terms_code", S), ("source_system", S), ("payment_terms_name", S),
    ("payment_terms_desc", S), ("payment_terms_days", I), ("discount_days", I),
    ("discount_percent", dec(5, 2)), ("load_ts", TS), ("update_ts", TS),
)

AR_ITEMS = _struct(
    ("accounting_doc", S), ("account_doc_line_item", S), ("fiscal_year", S), ("source_system", S),
    ("company_code", S), ("amt_doc", dec(23, 3)), ("amt_usd", dec(23, 3)),
    ("amt_usd_me", dec(23, 3)), ("amt_lcl", dec(23, 3)), ("doc_curr", S), ("lcl_curr", S),
    ("doc_date", D), ("posting_date", D), ("net_due_date", D), ("baseline_date", D),
    ("clearing_date", D), ("sold_to", S), ("customer_num_sk", S), ("gl_account", S),
    ("profit_center", S), ("sales_org", S), ("payment_terms", S), ("accounting_doc_type", S),
    ("posting_key", S), ("account_type", S), ("special_gl_indicator", S), ("ref_doc_num", S),
    ("assignment", S), ("reason_code", S), ("credit_analyst_name", S), ("credit_analyst_id", S),
    ("load_ts", TS), ("update_ts", TS),
)

FUND_ACCOUNTS = _struct(
    ("account_id", S), ("client_id", S), ("client_name", S), ("client_type", S),
    ("client_segment", S), ("domicile_country", S), ("risk_profile", S),
    ("relationship_manager", S), ("account_name", S), ("account_type", S), ("mandate_type", S),
    ("base_currency", S), ("inception_date", D), ("benchmark_id", S),
    ("management_fee_bps", dec(5, 2)), ("is_active", B), ("load_ts", TS), ("update_ts", TS),
)

HOLDINGS = _struct(
    ("holding_date", D), ("account_id", S), ("fund_id", S), ("quantity", dec(18, 6)),
    ("cost_price", dec(18, 6)), ("cost_value_local", dec(18, 2)),
    ("market_value_local", dec(18, 2)), ("currency", S), ("source_system", S),
    ("created_ts", TS), ("updated_ts", TS),
)

FUND_TRANSACTIONS = _struct(
    ("transaction_id", S), ("transaction_date", D), ("settlement_date", D), ("account_id", S),
    ("fund_id", S), ("transaction_type", S), ("quantity", dec(18, 6)),
    ("price_per_unit", dec(18, 6)), ("gross_amount", dec(18, 2)), ("fees", dec(18, 2)),
    ("tax_amount", dec(18, 2)), ("net_amount", dec(18, 2)), ("currency", S),
    ("source_system", S), ("created_ts", TS), ("updated_ts", TS),
)

NAV_PRICES = _struct(
    ("price_date", D), ("fund_id", S), ("nav_per_unit", dec(18, 6)),
    ("daily_return_pct", dec(10, 6)), ("ytd_return_pct", dec(10, 6)), ("currency", S),
    ("source_system", S), ("created_ts", TS),
)

FX_RATES = _struct(
    ("rate_date", D), ("from_currency", S), ("to_currency", S), ("exchange_rate", dec(18, 8)),
    ("source_system", S), ("created_ts", TS),
)

QUERY_HISTORY = _struct(
    ("query_id", S), ("query_text", S), ("query_type", S), ("query_tag", S),
    ("database_name", S), ("schema_name", S), ("user_name", S), ("role_name", S),
    ("warehouse_name", S), ("warehouse_size", S), ("execution_status", S), ("error_code", S),
    ("error_message", S), ("start_time", TS), ("end_time", TS), ("total_elapsed_time", L),
    ("execution_time", L), ("compilation_time", L), ("queued_overload_time", L),
    ("queued_provisioning_time", L), ("queued_repair_time", L), ("transaction_blocked_time", L),
    ("rows_produced", L), ("bytes_scanned", L), ("bytes_written", L),
    ("bytes_spilled_to_local_storage", L), ("bytes_spilled_to_remote_storage", L),
)

LOGIN_HISTORY = _struct(
    ("login_id", S), ("event_timestamp", TS), ("user_name", S), ("client_ip", S), ("reported_client_type", S),
    ("first_authentication_factor", S), ("is_success", S), ("error_message", S),
)

WAREHOUSE_EVENTS_HISTORY = _struct(
    ("event_id", S), ("timestamp", TS), ("warehouse_name", S), ("event_name", S), ("event_reason", S), ("size", S),
    ("credits_used_compute", dec(18, 6)), ("credits_used_cloud_services", dec(18, 6)),
)

TASK_HISTORY = _struct(
    ("name", S), ("database_name", S), ("schema_name", S), ("schedule", S), ("definition", S), ("state", S),
    ("scheduled_time", TS), ("query_start_time", TS), ("completed_time", TS), ("error_message", S),
)

WAREHOUSE_CONFIG_CHANGES = _struct(
    ("change_id", S), ("requested_at", TS), ("requested_by", S), ("action", S), ("config_scope", S), ("scope_name", S),
    ("warehouse_name", S), ("priority", I), ("is_active", T.BooleanType()), ("effective_from", D), ("effective_to", D),
    ("notes", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "customer_master": CUSTOMER_MASTER,
    "sales_orders": SALES_ORDERS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "payment_terms": PAYMENT_TERMS,
    "ar_items": AR_ITEMS,
    "fund_accounts": FUND_ACCOUNTS,
    "holdings": HOLDINGS,
    "fund_transactions": FUND_TRANSACTIONS,
    "nav_prices": NAV_PRICES,
    "fx_rates": FX_RATES,
    "query_history": QUERY_HISTORY,
    "login_history": LOGIN_HISTORY,
    "warehouse_events_history": WAREHOUSE_EVENTS_HISTORY,
    "task_history": TASK_HISTORY,
    "warehouse_config_changes": WAREHOUSE_CONFIG_CHANGES,
}

# Columns whose equal values mark rows as exact copies of one another; a
# dedupe on these columns equals a whole-row distinct but shuffles only the
# key columns' hash, with the other columns in use alongside.
COPY_KEYS: dict[str, list[str]] = {
    "customer_master": ["customer_num_sk", "source_system", "update_ts"],
    "sales_orders": ["source_system", "order_id", "order_line", "changed_date"],
    "invoices": ["source_system", "invoice_id", "invoice_line"],
    "payments": ["payment_id"],
    "payment_terms": ["payment_terms_code", "source_system"],
    "ar_items": ["source_system", "company_code", "accounting_doc", "account_doc_line_item",
                 "fiscal_year"],
    "holdings": ["holding_date", "account_id", "fund_id"],
    "fund_transactions": ["transaction_id", "updated_ts"],
    "nav_prices": ["fund_id", "price_date", "created_ts"],
    "fx_rates": ["from_currency", "to_currency", "rate_date"],
    # more than the id, so that filters on the others pass below the dedupe and reach the scan
    "query_history": ["query_id", "start_time", "query_type", "execution_status", "database_name",
                      "user_name", "warehouse_name"],
    "login_history": ["login_id"],
    "warehouse_events_history": ["event_id"],
    "task_history": ["name", "scheduled_time"],
    "warehouse_config_changes": ["change_id"],
}
