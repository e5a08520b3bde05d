"""Shared SQL expression builders, with a single definition of each formula.

Every function takes and returns Spark SQL expression strings for ``selectExpr``, ``where`` or
``expr``. This needs one JVM call per expression, whereas ``Column`` arithmetic needs several per
operator, and both produce the same plan. Results are safe to embed in larger expressions.
"""
