"""Table builders: bronze, silver and gold operators and quality checks.

Every builder takes DataFrames and returns a DataFrame; none runs an action
unless its docstring says so.
"""
