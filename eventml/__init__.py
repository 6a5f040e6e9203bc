"""eventml: event-stream analytics on Spark.

Profiles nested audit and trace-span streams, judges whether they are fit for
training, trains and explains boosted-tree classifiers, scores outliers without
labels, scores new events with Structured Streaming and generates labelled
events shaped by a business calendar. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
