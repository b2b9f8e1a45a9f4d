"""Ready-made jobs, each a function of a session and a folder of input tables.

The folder holds the tables of ``yearbook.sources.tables`` and is only read. Jobs that write do so to a warehouse in
scratch space, and return what they wrote.
"""
