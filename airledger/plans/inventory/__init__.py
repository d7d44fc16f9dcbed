"""Preparation, correction, comparison and auditing of the national inventory."""
