"""Jobs: read a folder of tables, run an operator chain, return (and sometimes write) results.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
dataset per table (``campaigns.parquet``, ``leads.parquet``, ...).
"""
