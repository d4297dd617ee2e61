"""revsift: review moderation and analysis on Spark.

The package turns review exports, collector writes and saved web pages into
stored review, user and place tables; cleans and language-tags review text;
derives sentiment, keyword and topic features; flags policy violations; trains
and evaluates text classifiers; and profiles a review corpus.  Every operator
is a function from DataFrame to DataFrame built on Spark SQL and MLlib.

Layout:
    functions/  column expressions shared by the operators (text, numbers, keys)
    sources/    readers and writers: Parquet tables, CSV data sets, HTML elements
    operators/  DataFrame -> DataFrame building blocks
    plans/      runnable jobs over a folder of tables, one per report or table
    streaming/  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
