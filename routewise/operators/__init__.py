"""Operators: parsing, the city lookup, routing policies and topic bookkeeping."""
