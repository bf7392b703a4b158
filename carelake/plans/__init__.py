"""Jobs: compositions of operators over source folders, layers and catalogs.

Each public ``(spark, source_dir)`` function reads the clinical tables of a
folder and returns its result as a DataFrame.
"""
