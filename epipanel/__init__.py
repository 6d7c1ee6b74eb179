"""epipanel: panel analytics for daily epidemic and vaccination reporting on Spark.

The library is a set of lazy DataFrame transformations.  Sources read the
daily case file, the vaccination report feed, the wide case matrices and the
vaccination source metadata; operators express panel primitives (current
report per key, forward fill, row look-ahead, as-of attach, calendar
rolling windows); plans compose them into the published tables, checks and
study reports; streaming holds the incremental, restartable jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
