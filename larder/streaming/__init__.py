"""Structured Streaming jobs that keep tables up to date as feed data arrives.

Every ``start_*`` function takes streaming DataFrames and a dedicated output directory, and returns the
running query. With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped; without one,
it processes the available data and terminates. Restarting with the same directory resumes from the checkpoint.
"""
