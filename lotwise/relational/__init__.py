"""Skew-tolerant joins, rankings and running aggregates that stay parallel when one key holds most of the rows."""
