"""End-to-end jobs, from input tables to stored results.

Every public function of a job module takes ``(spark, source)`` and keyword options, and returns
a DataFrame; each is also a command of ``python -m gamewatch``. Each module has a companion
``*_sql.py`` with reference queries in DuckDB SQL, which the tests compare with the Spark jobs.
"""
