"""Lightweight queries for ad hoc data inspection."""
