"""Column expressions. Arguments are column names or SQL expressions; results are Columns.

Results are independent of the session time zone and ANSI mode.
"""
