"""The lender's jobs, built from the generic operators.

A function that takes ``(spark, data_dir)`` is a complete job over the tables in that directory. If
the job can be expressed in SQL, a ``.sql`` file of the same name sits next to it and the tests
compare the results. The other functions take tables or DataFrames and are shared between jobs.
"""
