"""hoopflow: basketball league analytics on Spark DataFrames.

Raw feeds (schedule, rosters, nested box-score documents and play-by-play
events) are cleaned into typed silver tables, joined and aggregated into gold
tables, and served through reports, named views and data-quality checks.
Every job is a function of DataFrames (or of a feed folder) that returns a
lazy DataFrame, so Catalyst plans the whole chain.
"""

__all__ = ["jobs"]
