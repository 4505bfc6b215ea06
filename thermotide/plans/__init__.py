"""Built-in jobs that run on a directory of exported tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is read-only.
Jobs that write or stream use a new store under ``spark.checkpoint.dir`` and read their result back
from it. Jobs that only report on the readings log also accept the directory of a live store.

The ``*_SQL`` constant next to each job is its reference implementation in DuckDB SQL, written for
clarity rather than speed. The tests compare the two results.
"""
