"""Reusable DataFrame operators: lookups, lookback joins, contact matching,
revenue allocation, stacking and attribution weights."""
