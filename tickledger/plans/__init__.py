"""Runnable jobs: each reads the tables of a data folder and returns one query's result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs that the
query defines as writing a table write it under the session's shared folder
(see ``tickledger.session.shared_dir``) and return the written table.
"""
