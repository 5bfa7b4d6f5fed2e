"""Whole jobs. Each public function in :mod:`playvalue.plans.jobs` takes a session and
the folder holding the landed tables and returns a DataFrame."""
