"""slabstat: population analytics for graded trading cards on Apache Spark.

Population reports say how many copies of each card received each grade,
along the hierarchy sport -> year -> set -> card -> grade, and how that
changes from snapshot to snapshot. The package turns stored report pages and
certificate feeds into typed tables, merges them with per-table update
policies, checks them, and answers distribution, trend, rollup, freshness and
audit questions with DataFrames, Spark SQL and Structured Streaming.

Layout:
    sources/    typed table reads and writes (parquet, monthly partitions,
                audit log files, JDBC)
    functions/  column expressions shared by the jobs
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read a table folder and run one operator end to end
    streaming/  incremental versions of the feed merge and metric summaries
"""

__version__ = "0.1.0"
