"""Ready-made jobs over the standard tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that must write a table write
it under the session's checkpoint folder and return what they wrote.
"""
