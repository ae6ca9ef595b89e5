"""Streaming jobs that incrementally update the tables of a `Store`.

They share the batch job interface. By default a job processes all available data and returns its
table; rerunning with the same `output` resumes from there. See `Pace` to keep it running.
"""
