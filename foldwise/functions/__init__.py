"""Row-level SQL expression builders.

Every function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. Class vectors
are unrolled into scalar arithmetic, which stays inside whole-stage code generation, and a wide projection needs only
one JVM call instead of one per operator.
"""
