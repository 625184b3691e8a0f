"""scoutbook: tournament analytics on Spark.

Landed JSON listings of events, teams, matches and rankings are flattened into
typed tables, kept current by batch and streaming upserts, and turned into
team ratings (OPR, CCWM, DPR), leaderboards, schedules, standings and season
summaries.  Every function takes and returns lazy DataFrames, so Catalyst
plans the whole job and nothing table-sized passes through the Spark driver.
"""

__all__ = ["schemas"]
