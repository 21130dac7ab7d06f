"""Jobs bound to a folder of input tables.

Each function takes ``(spark, data_dir)``, reads the Parquet tables it
needs from ``data_dir`` and returns the job's result as a DataFrame, with
the production defaults as parameters.  Jobs that write (corpora, release
tables, vector exports) write under ``trailvec.config.output_root``.
"""
