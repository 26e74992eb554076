"""Job definitions: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each job reads its inputs and settings, calls the operators and writes any output tables it owns.
"""
