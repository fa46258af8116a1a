"""Named queries: each takes a SparkSession and a release folder and returns a DataFrame.

Each query module has a companion ``<module>_sql`` with equivalent DuckDB SQL over the release's
tables. The tests compare their results.
"""
