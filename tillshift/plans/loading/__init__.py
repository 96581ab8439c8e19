"""Validation, cleaning and correction of the weekly report."""
