"""Ready-made plans over a folder of exported tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame; nothing is collected.
"""
