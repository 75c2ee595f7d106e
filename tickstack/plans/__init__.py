"""Jobs: each reads the quote tables from a folder, runs its plan and returns the result.

Every job takes ``(spark, tables_dir)`` plus optional parameters. Jobs that keep a
table write it under a fresh folder of the shared checkpoint directory and return
the table as read back.
"""
