"""Reusable DataFrame transformations, parameterized by date, window width and dimensions."""
