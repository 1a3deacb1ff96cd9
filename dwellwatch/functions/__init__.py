"""Scalar expression helpers. Most return Spark SQL strings for use in `selectExpr` and `where`."""
