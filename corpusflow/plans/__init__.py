"""Jobs: each reads a folder of the store's tables, runs operators, writes what
it must (new table versions, quarantines, work items) under a fresh run folder
and returns its result as a DataFrame. Signature: ``job(spark, tables_dir)``."""
