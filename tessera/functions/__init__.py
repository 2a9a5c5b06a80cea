"""Scalar column expressions and distribution functions."""
