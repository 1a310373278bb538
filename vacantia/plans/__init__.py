"""The jobs. Each takes a session and a source of tables, and returns its result as a DataFrame.

Every package here has a module `sql` that states its results in plain DuckDB SQL, as a second opinion for the tests.
"""
