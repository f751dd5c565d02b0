"""Jobs: each function takes (spark, data_dir), reads the folder's tables and returns a DataFrame.

``data_dir`` holds ``posts``, ``messages``, ``places`` and ``request_log`` as
parquet.  Batch jobs are in :mod:`lexigeo.plans.batch`, streaming jobs (run to
the end of the available log) in :mod:`lexigeo.plans.streams`.
"""
