"""Whole jobs: each reads a data folder and returns one result DataFrame."""
