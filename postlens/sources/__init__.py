"""Readers and writers: statuses, the message log, the document store, word lists."""
