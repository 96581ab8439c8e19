"""Resumable end-to-end analysis pipeline."""
