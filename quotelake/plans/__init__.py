"""Jobs, organized by layer and subject area.

Each module contains the job itself, which takes DataFrames or a `Lake`, and a `(spark, data_dir)`
entry point that runs it on the input tables in a directory. Entry points that write use a sandbox
lake and never modify the input directory.
"""
