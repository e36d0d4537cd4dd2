"""Runnable jobs. Each takes a session and the folder holding the input tables.

A job reads its tables with their declared schemas, composes operators from
``vitrine.operators`` and returns a lazy DataFrame; jobs that write (bronze,
silver, gold, ledgers, outboxes, reports) write below the shared folder named
by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
