"""Reusable DataFrame transformations: aggregations, zone joins, rankings and exact quantiles."""
