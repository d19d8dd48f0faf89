"""tidewater: message-topic jobs on Spark.

Three jobs and the reports around them, each written as DataFrame transforms:

* the time job turns ``{"time": ISO-8601}`` messages into ``{"usecs": n}`` messages;
* the name job turns ``{"name": full name}`` messages into
  ``{"firstname": FIRST, "totalchars": running total}`` messages;
* word count builds a case-folded word histogram over lines of text.

Every job runs in batch over a landed topic table and as a Structured Streaming
query over a folder of landed topic files.
"""

__version__ = "0.1.0"
