"""Row-level transformations as Spark SQL expressions.

Each function takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. A wide
projection built this way needs a single JVM call instead of one call per expression node.
"""
