"""playvalue: role-based basketball offence valuation on Spark.

The package turns landed box-score, passing, play-type, play-by-play, shot-tracking and
league-average feeds into validated per-season staging snapshots, values every player's
offence by role (on-ball, off-ball, transition) against league baselines, and answers the
leaderboard, roster, career and peak questions asked of the resulting league table.

Layout:
    functions/  column-expression helpers and the name-cleaning UDF
    sources/    readers for the landed feeds, parsers for JSON and HTML payloads, sinks
    operators/  DataFrame-to-DataFrame building blocks (staging, model, views, checks)
    plans/      whole jobs: each takes (spark, root) and returns a DataFrame
    streaming/  the incremental daily refresh as a Structured Streaming job
"""

__version__ = "0.2.0"
