"""Whole jobs: the warehouse pipeline and the named jobs that read a folder of source tables."""
