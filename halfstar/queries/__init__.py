"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Unless noted otherwise, "ratings" are the rows of ``ratings`` with a rating from 0 to 5, including
duplicates. "Reserved ratings" are the holdout set: ratings of the pairs in ``probe_pairs`` whose
user and movie also occur in other pairs. Models that predict them are fitted on all remaining
ratings. A ``side`` column contains either ``movie`` or ``user``.

Functions that write output take an optional ``output_dir``, which defaults to scratch space. Where
a result can be expressed in plain SQL, the function is followed by a straightforward DuckDB
reference query, and the tests check that both give the same result.
"""
