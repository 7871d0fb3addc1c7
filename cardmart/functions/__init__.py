"""Scalar and aggregate functions that use only built-in Spark expressions.

Each function takes a Spark SQL expression string (usually a column name) and returns another, for use
in ``selectExpr``, ``where`` or ``F.expr``. Cleaning the feed takes close to a thousand expression
nodes. SQL strings need one JVM call per column, whereas the equivalent ``Column`` objects would take
seconds to build for every query and every micro-batch.
"""
