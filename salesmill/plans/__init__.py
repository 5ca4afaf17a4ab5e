"""The business logic, one package per subject.

In each package, ``queries.py`` holds the ready-made queries: functions of a session and a data
folder. The modules beside it hold the logic, as functions of DataFrames and as jobs that take
their inputs and targets as arguments. ``sql/`` states the expected results for the tests.
"""
