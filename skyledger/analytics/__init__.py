"""Read-only reports on the readings, the feeds and the run log.

Each report is a DataFrame transformation, paired with a ``(spark, data_dir)`` wrapper that runs
it on a directory of tables, such as a store.

Windows over readings partitioned by city are safe at any scale: a city has at most one reading
per date, which bounds the partition size. The feeds have no such bound and are only aggregated.
"""
