"""End-to-end jobs. Each takes its table names, so a scheduler can run it independently."""
