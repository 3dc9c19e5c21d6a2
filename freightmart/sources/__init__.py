"""Readers and writers: landing area, ledger store and warehouse folders."""
