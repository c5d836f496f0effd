"""Read raw input and parse it into typed rows.

Each ``check_*`` function returns all of its input records with a ``reason`` column that is null
for valid records. Filtering on that column splits the result into accepted and rejected rows.
"""
