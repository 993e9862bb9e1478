"""Scalar expressions that run in the JVM.

Each function takes column names or SQL expressions and returns a ``Column``.
"""
