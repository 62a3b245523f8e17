"""Batch jobs, organised into one package per domain.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns a
DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new subdirectory of
the session's shared checkpoint directory.
"""
