"""Model-based and bootstrap estimates."""
