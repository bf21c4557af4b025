"""Scalar expressions, written as Spark SQL strings so that wide projections are quick to build."""
