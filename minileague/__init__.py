"""minileague: fantasy-football mini-league analytics on Spark.

Raw crawler payloads (league member pages, squad pages, the game's master
documents and fixture lists) are parsed into keyed tables, joined into one
enriched pick table and reduced to league tables, captain summaries, pick
breakdowns and spreadsheet exports. Every step is a lazy DataFrame function,
so one job can process a whole season for millions of managers.
"""

__all__ = ["schemas"]
