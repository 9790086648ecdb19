"""Batch jobs that read from input paths and write tables.

Jobs can be retried after a failure. Jobs that append skip steps already completed for the same
input; a step is repeated only if the job is interrupted immediately after that step finishes.
"""
