"""Queries and jobs: each builds its result from the stored tables of a data folder."""
