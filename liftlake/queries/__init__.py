"""Every job and report as a function of a session and a snapshot folder.

A snapshot is a folder of ``<table>.parquet`` copies of a warehouse, or the root of a live one. Jobs
that write are tried in a scratch warehouse that starts from the snapshot, so the folder itself is
only ever read.
"""
