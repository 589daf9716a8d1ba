"""Output sinks: folders of plain Parquet or text files, and the console.

Output is written to a hidden staging folder and committed atomically by renaming it. Like Spark's
streaming checkpoints, this requires a file system with atomic renames. Output from earlier runs is
never deleted, only superseded by newer output.
"""
