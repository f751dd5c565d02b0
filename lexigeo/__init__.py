"""lexigeo: where and when words are used in streams of short posts, on Spark.

The library turns raw posts and producer messages into word occurrences tagged
with a geohash cell and a one-minute bucket, counts them exactly (the word cube)
or approximately (a mergeable Count-Min sketch), and answers timeline, map and
heat-map questions from either store.  Every operator is a DataFrame-to-DataFrame
function, so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
