"""Structured Streaming jobs that incrementally update warehouse tables as postings, changes and files arrive.

Each function starts a query and returns it. By default the query processes all available data and stops; with an
``interval`` such as ``"1 minute"`` it keeps running. A restarted query resumes from its checkpoint.

Late data must never be dropped, so there are no watermarks and state is kept in the tables themselves.
Each micro-batch runs as an idempotent batch job that aggregates before joining.
"""
