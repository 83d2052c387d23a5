"""Spark SQL expression builders for row-level rules.

Each function takes column names or expressions and returns an expression for ``selectExpr``,
``where`` or ``F.expr``. They use only built-in functions, which avoids Python UDF overhead.
"""
