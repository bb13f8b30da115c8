"""Job entry points: functions of ``(spark, data_dir)`` that read a folder of input tables and return a DataFrame.

The input folder is read-only: jobs that modify a store work on a copy in the shared checkpoint folder.
"""
