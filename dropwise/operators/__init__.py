"""Relational operators of the load: canonical spelling, cleaning, de-duplication and
accounting, each a DataFrame -> DataFrame transform."""
