"""Reusable table operators, each a DataFrame-in, DataFrame-out function."""
