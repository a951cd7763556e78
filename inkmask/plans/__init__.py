"""Ready-made jobs over the tables of a mail archive.

Each job takes the session and the folder that holds the tables, and returns a DataFrame. A job that
stores its result also takes ``output``, which defaults to a new folder in the shared scratch space, and
returns what it reads back from there.
"""
