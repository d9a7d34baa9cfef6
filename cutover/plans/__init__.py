"""Mapping sheets, conversion, and the jobs over a folder of input tables."""
