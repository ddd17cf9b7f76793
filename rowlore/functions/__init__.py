"""Column-level building blocks: Spark SQL expressions and a few Arrow batch kernels."""
