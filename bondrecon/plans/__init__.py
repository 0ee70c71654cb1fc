"""Reports implemented as DataFrame transformations.

Each package also has a ``queries`` module that runs its reports on a directory of tables, and an
``sql`` directory with the equivalent plain SQL queries.
"""
