"""Composed jobs: the warehouse layers over one set of raw tables, and the
named jobs that read a folder of raw tables and return one result each."""
