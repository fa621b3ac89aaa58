"""Text corpus preprocessing for language model training.

Nothing else in labloom imports this package. See the README in this directory for an overview.
"""
