"""Batch jobs that populate and maintain warehouse tables.

Every job is idempotent: rerunning it after a success or a failure produces the same tables.
"""
