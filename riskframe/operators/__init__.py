"""Distributed building blocks: ordered running sums, exact quantiles, splits."""
