"""Readers and writers: landed page tables, stored tables and versioned table folders."""
