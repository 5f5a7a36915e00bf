"""Entry points over a data folder: one function per table query, and the table-writing jobs."""
