"""Structured Streaming jobs that keep tables current as files and updates arrive.

None of the jobs sets a watermark, because order lines and returns must be counted however late they
arrive. State is therefore stored on disk in RocksDB and grows with the number of distinct ids seen.
"""
