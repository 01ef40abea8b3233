"""Reference implementations of the plans in plain Python, without Spark, for testing the library.

A function named after a plan takes a :class:`~tests.brute_force.wiki.Wiki` and returns the
expected rows. Plans with more than one valid result are validated by property checks in ``laws``.
"""
