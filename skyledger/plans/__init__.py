"""Batch jobs that write data: fetches, loads, store maintenance and exports.

Each job takes a store or an output directory. A companion function taking ``(spark, data_dir)``
runs the job on a working copy of a directory of tables and returns the written data.
"""
