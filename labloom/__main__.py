"""Run a job: ``python -m labloom --help``."""

from labloom.cli import main

main()
