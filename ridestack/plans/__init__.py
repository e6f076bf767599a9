"""Whole jobs: the pipeline runs (``refresh``) and the named jobs over source folders (``jobs``)."""
