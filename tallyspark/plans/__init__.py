"""Named report jobs: each takes a session and a folder of tables and returns a DataFrame.

A folder holds one ``<table>.parquet`` per input (sale_messages,
payment_messages, click_events, order_lines, shoppers, products, promotions,
daily_targets, monthly_budgets, broker_logs, metric_samples).
"""
