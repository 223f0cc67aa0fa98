"""DataFrame transformations.

Many take a `scope`: the columns that identify one release, defaulting to the source key.
"""
