"""Batch jobs, organized by domain.

Every job takes `(spark, source)` plus keyword options, and returns its result as a DataFrame.
Jobs that also write tables take a `Store` directory as `output`, defaulting to a temporary
directory. A `.sql` file next to a job expresses its default result in plain SQL.
"""
