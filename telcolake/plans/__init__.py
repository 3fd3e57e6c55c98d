"""Jobs: each public function takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder that holds one Parquet dataset per landing feed or
reference table.  The pure transformations behind each job live beside it and
take DataFrames, so they run the same on any source.
"""
