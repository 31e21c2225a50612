"""The analytics questions, each as DataFrame functions plus a runner over a folder of log tables.

Each module answers one family of questions.  Functions named after a result
take already-read DataFrames; ``run_<result>(spark, folder)`` reads the raw
tables from ``folder`` and returns the result DataFrame.  Files in ``sql/``
state the same results in DuckDB SQL; the test suite compares the two.
"""
