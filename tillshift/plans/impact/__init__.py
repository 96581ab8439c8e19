"""Sales before and after the packaging change and other business events."""
