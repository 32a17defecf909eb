"""Link analysis over wiki revision histories, as Spark DataFrame jobs.

The package reads raw revision dumps, picks one revision per article,
builds the link graph and ranks it with iterative PageRank.  It also
counts words, revisions and out-links, normalises timestamps and keeps
current-revision tables fresh from a feed of new revisions, in batch and
with Structured Streaming.
"""

__version__ = "0.1.0"
