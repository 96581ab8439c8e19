"""Attribution and robustness checks for the change in sales."""
