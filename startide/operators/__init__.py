"""Analytic operators: DataFrame in, DataFrame out, clock passed explicitly."""
