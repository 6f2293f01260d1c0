"""Jobs over a data folder: each function takes ``(spark, data_dir)``.

They wire the raw tables to the operators and return lazy DataFrames
(streaming jobs run to completion first and return what they wrote).
"""
