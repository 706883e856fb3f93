"""Structured Streaming jobs: the three end-to-end pipelines, their consumers, and live reports and alerts.

Each live job maintains a table at the given ``path``, which ``tables.read_stored_table`` can read at any time.
No job drops late messages, and results are independent of micro-batch boundaries and restarts. Each ``run_*``
function takes ``(spark, data_dir)``, streams all data in that directory, and returns the output table.
"""
