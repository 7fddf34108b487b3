"""Named queries: functions of ``(spark, folder)`` that run one job on the tables in a data folder.

Any output is written to the application's scratch folder; call the job directly to choose another
path. The DuckDB SQL files next to each area's ``queries.py`` are reference implementations that
the tests compare the query results against.
"""
