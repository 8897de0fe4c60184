"""DataFrame -> DataFrame operators.

Each operator takes column names as arguments and returns a new DataFrame built
only from Spark's built-in functions (except the strict JSON check of service
replies), so whole pipelines stay inside Catalyst and whole-stage code generation.
"""
