"""Jobs: each reads the landed tables from a folder and composes the operators.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that save
tables take their output folder as an argument or use the session's shared
checkpoint folder.
"""
