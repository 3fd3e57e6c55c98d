"""Reusable DataFrame operators: validation, change tracking, spines, numbering."""
