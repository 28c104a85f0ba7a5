"""Models trained on device readings with Spark ML."""
