"""Named jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler calls.  They read the log tables, apply the operators and
return the result lazily; store-writing jobs write into a fresh folder below the session's shared
work folder and return what they read back.
"""
