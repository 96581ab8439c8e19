"""Test helpers for building input data, comparing results and injecting job failures."""
