"""Runnable jobs.

``reports`` runs read-only analyses over a folder of stored tables; ``warehouse`` holds
the date-partitioned tables the loading jobs write; ``ingest``, ``hourly``,
``baseline`` and ``daily`` are those loading jobs.
"""
