"""Batch jobs. Each takes input and output paths, runs one routine task and publishes the result.

Jobs write only to tables with fixed names under the output path, never to the output path itself.
"""
