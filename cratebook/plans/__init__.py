"""The batch jobs.

Each takes a session and the folder of delivered tables, then optionally an output folder and its
own options. It writes its outputs there and returns its result as a DataFrame.
"""
