"""CLI entry point for `python -m tillshift`."""

from tillshift.cli import main

main()
