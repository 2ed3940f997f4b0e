"""cartwheel: household purchase analytics on Spark.

Purchase-line, product and household tables go in; reports, basket statistics,
model training frames, fitted MLlib models and published score tables come out.
Every job is a plain function from DataFrames to DataFrames so that Catalyst
sees the whole plan; the few jobs that write (reloads, score tables, streams)
take the folder to write to as an argument.
"""

__version__ = "0.1.0"
