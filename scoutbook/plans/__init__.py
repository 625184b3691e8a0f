"""Selections of listed events and their children, and the incremental sync plan."""
