"""Features, encodings and price models, built on Spark MLlib."""
