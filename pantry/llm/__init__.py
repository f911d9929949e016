"""Operators that prepare text for language-model training.

Every operator takes and returns DataFrames and works on whole texts. The
functions named after a report take (spark, folder) and read the tables
``documents``, ``labels``, ``benchmark`` or ``conversations`` of that folder.
"""
