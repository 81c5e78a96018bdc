"""CLI entry point: `python -m farelake --help`."""

from farelake.cli import main

main()
