"""Data sources and sinks. Every storage root is a Hadoop URI, such as hdfs://, s3a:// or a path."""
