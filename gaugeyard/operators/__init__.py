"""Reusable DataFrame transformations for the loads and reports."""
