"""Month-end projection of daily business series on Apache Spark."""
