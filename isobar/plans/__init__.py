"""End-to-end analyses.

Each module holds DataFrame-to-DataFrame analyses, ``run_<name>(spark,
tables_dir)`` entry points that read a folder of Parquet tables, and, where a
result can be stated in SQL, a reference query ``<NAME>_SQL`` (DuckDB
dialect over views named after the tables) that the tests compare with.
"""
