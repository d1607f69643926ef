"""Readers and writers: tables, the upload folder listing, uploaded CSV lines and workbooks, CSV output."""
