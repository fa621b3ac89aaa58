"""Classifiers fitted with Spark ML, stored as plain numbers, and applied as column expressions."""
